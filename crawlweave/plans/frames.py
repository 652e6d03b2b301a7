"""Helpers for creating, combining and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Approximate maximum number of narrow rows per aggregation task (a few hundred MB in memory).
ROWS_PER_TASK = 400_000


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as report metrics."""
    if not rows:
        return empty_frame(spark, schema)
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(target: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Return ``target`` with ``updates`` added, replacing existing rows with the same ``key``."""
    return target.join(updates, key, "anti").unionByName(updates)


def compute_partition_count(
    spark: SparkSession, total_size: int, max_per_task: int
) -> int:
    """Return enough partitions to stay within ``max_per_task``, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, ceil(total_size / max_per_task))


def repartition_by_row_count(
    df: DataFrame, row_count: float | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` using the estimated ``row_count`` to bound aggregation memory.

    Spark sizes tasks by compressed input bytes. That is a poor estimate for a high-cardinality
    aggregation, especially after a join has multiplied the rows.
    """
    if (row_count or 0) <= ROWS_PER_TASK:
        return df
    return df.repartition(
        compute_partition_count(df.sparkSession, ceil(row_count), ROWS_PER_TASK), *keys
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are too few input files to give every core a task."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if 0 < len(df.inputFiles()) < num_cores else df
    )
