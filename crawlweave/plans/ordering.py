"""Top-k and running aggregates that never require a whole group or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlweave.plans.lineage import materialize

SortOrder = Sequence[Column | str]

# Spark applies a per-group limit before the shuffle only up to this threshold. For larger limits,
# each group is hashed into _NUM_BUCKETS buckets and the limit is first applied per bucket.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_BUCKETS = 1024
# SQL templates that merge a partition's running aggregate with that of the preceding partitions.
_COMBINE_EXPRESSIONS = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position`` column.

    The limit is also applied before the shuffle, so a skewed group emits at most ``k`` rows per
    task or bucket.
    """
    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted = df.withColumn(
            "_part", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_BUCKETS))
        )
        df = _limit_by_row_number(salted, [*keys, "_part"], order, k).drop(
            "_part", "position"
        )
    return _limit_by_row_number(df, keys, order, k)


def _limit_by_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {k}")


def top_k_overall(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Only those rows go to a single task."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: SortOrder, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group.

    This scales to groups of any size. The rows are range-partitioned, the window is evaluated
    within each partition, and totals are carried forward for groups that span partitions.

    Args:
        df: The input DataFrame.
        keys: The grouping columns, which must not be null.
        order: The sort order within a group.
        aggregates: Maps each new column to a function ("sum", "min" or "max") and the SQL
            expression to aggregate. With no preceding rows, a sum is 0 and the others are null.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    agg_exprs = {
        name: F.expr(f"{func}({value})") for name, (func, value) in aggregates.items()
    }
    preceding_rows = (Window.unboundedPreceding, -1)

    carry_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_rows)
    )
    carried_totals = (
        partitioned.groupBy("_slice", *keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(
            "_slice",
            *keys,
            F.count("*").over(carry_window).alias("_earlier_slices"),
            *(
                F.expr(f"{func}({name})").over(carry_window).alias(f"_carried_{name}")
                for name, (func, _) in aggregates.items()
            ),
        )
        .filter("_earlier_slices > 0")
    )

    local_window = (
        Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(*preceding_rows)
    )
    combined_exprs = [
        f"{_COMBINE_EXPRESSIONS[func].format(name, f'_carried_{name}')} AS {name}"
        for name, (func, _) in aggregates.items()
    ]
    # Only a partition's first group can start earlier, so at most one row per partition is broadcast.
    return (
        partitioned.withColumns(
            {name: expr.over(local_window) for name, expr in agg_exprs.items()}
        )
        .join(F.broadcast(carried_totals), ["_slice", *keys], "left")
        .selectExpr(*df.columns, *combined_exprs)
    )
