"""Bucketed Parquet directories, which Spark can join on the bucket key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each directory is temporarily registered as
an external table while writing or planning a read. Dropping the table does not delete the files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(rows: DataFrame, path: str, key: str, count: int) -> None:
    """Write bucketed Parquet to a new directory. Each task writes one file per non-empty bucket."""
    with _temporary_table(rows.sparkSession) as table_name:
        rows.write.bucketBy(count, key).saveAsTable(table_name, "parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, count: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed`` with the same ``key`` and ``count``."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {count} BUCKETS LOCATION :path",
            {"path": path},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"crawlweave_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
