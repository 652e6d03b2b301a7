"""Skew-resistant joins that distribute hot keys across the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key that would produce more than TILE_ROWS**2 output rows is split into tiles of about that size.
TILE_ROWS = 1024


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime and otherwise
    splits the skewed partitions of ``rows``. However, splitting requires both sides to come directly
    from a shuffle, and a table that was just grouped by the join key would skip its shuffle.
    Wrapping the key in an identity expression that is opaque to the planner forces that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else on
    opaque_keys = {key: F.expr(f"greatest({key}, {key})") for key in join_keys}
    return rows.join(table.withColumns(opaque_keys), join_keys, how)


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per ``key``. Scans both twice.

    AQE sees only a join's input size, which is a poor predictor of its output size. The output rows
    per key are therefore counted first, and hot keys are salted across a grid of tiles.
    """
    key_counts = [rows.groupBy(key).count() for rows in (left, right)]
    grid_sizes = (
        key_counts[0]
        .toDF(key, "lefts")
        .join(key_counts[1].toDF(key, "rights"), key)
        .selectExpr("*", f"ceil(double(lefts) * rights / {TILE_ROWS**2}) AS tiles")
        .filter("tiles > 1")
        .selectExpr(key, "tiles", f"least(tiles, ceil(lefts / {TILE_ROWS})) AS _rows")
        .selectExpr(key, "_rows", "ceil(tiles / _rows) AS _columns")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            lookup_join(rows, grid_sizes, key, "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn(salt_col, F.pmod(F.xxhash64(*rows.columns), salt_col))
            .withColumn(replica_col, F.expr(f"explode(sequence(0, {replica_col} - 1))"))
            .repartition(num_partitions, key, "_rows", "_columns")
        )

    salted = salt_and_replicate(left, "_rows", "_columns"), salt_and_replicate(
        right, "_columns", "_rows"
    )
    return (
        salted[0].join(salted[1], [key, "_rows", "_columns"]).drop("_rows", "_columns")
    )


def unseen(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Anti join ``rows`` against ``existing`` on ``key``. Either side may have duplicate keys."""
    return lookup_join(rows, existing.select(key).distinct(), key, "anti")
