"""Bitmap prefiltering, for selecting wide rows by id without shuffling rows that cannot match.

The ids are aggregated into a bounded-size bitmap, which is broadcast regardless of how many there
are. Rows whose bit is unset cannot match and skip the shuffle; an exact join resolves the rest.
Ids may be integers or strings. Strings are hashed to get their bitmap position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.plans.frames import union_all
from crawlweave.plans.skew import lookup_join

# Maximum number of 64-bit words in a bitmap. Prime, so that ids with a common stride use them all.
BITMAP_WORDS = 524_287


def prefilter_by_keys(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Keep ``rows`` whose ``key`` is in ``ids`` without shuffling them. Allows false positives."""
    return _marked(rows, ids, key).filter("_marked").select(rows.columns)


def only(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return exactly the ``rows`` whose ``key`` is among the distinct ``ids`` (semi join)."""
    return _filter_by_exact_match(rows, ids, key, "semi")


def without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` that ``only`` excludes (anti join). Scans ``rows`` twice."""
    return _filter_by_exact_match(rows, ids, key, "anti").union(
        _filter_unmarked_rows(rows, ids, key)
    )


def sparse_left_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` to a ``table`` that matches only a few of them. Scans ``rows`` twice."""
    joined = lookup_join(prefilter_by_keys(rows, table, key), table, key, "left")
    return union_all([joined, _filter_unmarked_rows(rows, table, key)])


def _filter_unmarked_rows(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return _marked(rows, ids, key).filter("NOT _marked").select(rows.columns)


def _filter_by_exact_match(
    rows: DataFrame, ids: DataFrame, key: str, how: str
) -> DataFrame:
    candidates = _marked(rows, ids, key).filter("_marked")
    # Reference _marked so the optimizer cannot move the exact join ahead of the bitmap filter.
    join_condition = F.expr(f"{key} = _id AND (_marked OR _id IS NULL)")
    return candidates.join(ids.selectExpr(f"{key} AS _id"), join_condition, how).select(
        rows.columns
    )


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    numeric_key = f"xxhash64({key})" if dict(rows.dtypes)[key] == "string" else key
    word_index = F.expr(f"pmod(shiftright({numeric_key}, 6), {BITMAP_WORDS}) AS _word")
    bit_mask = f"shiftleft(1L, int({numeric_key} & 63))"
    bitmap = ids.groupBy(word_index).agg(F.expr(f"bit_or({bit_mask}) AS _bits"))
    probed = rows.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    return probed.withColumn("_marked", F.expr(f"coalesce(_bits & {bit_mask}, 0) != 0"))
