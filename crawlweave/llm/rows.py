"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hash table with this many keys takes about 50 MB.
MAX_BROADCAST_KEYS = 500_000


def unpack_rows(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, replacing fields with the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in names), *extra_cols
    )


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow key table if it is small enough, to avoid shuffling text."""
    return F.broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys
