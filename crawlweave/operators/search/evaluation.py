"""Evaluate search rankings using the pages users clicked as relevance labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.plans.frames import union_all
from crawlweave.plans.skew import lookup_join


def evaluate_rankers(
    searches: DataFrame, results: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute metrics per ``ranker`` and ``day``: labelled ``searches``, hits at any position
    (``found``), hits at position 1 (``found_first``) and ``mean_reciprocal_rank`` (0 for a miss).

    Args:
        searches: Searches with a ``search`` key, ``asked_at`` and ``chosen_url_id``.
        results: Mapping of ranker name to its ``search``, ``url_id`` and ``position`` rows.
    """
    rankings = union_all(
        hits.select(F.lit(ranker).alias("ranker"), "search", "url_id", "position")
        for ranker, hits in results.items()
    )
    labels = searches.dropna(subset="chosen_url_id").select(
        F.explode(F.lit(list(results))).alias("ranker"),
        "search",
        F.col("chosen_url_id").alias("url_id"),
        F.col("asked_at").cast("date").alias("day"),
    )
    return (
        lookup_join(labels, rankings, ["ranker", "search", "url_id"], "left")
        .groupBy("ranker", "day")
        .agg(
            F.count("*").alias("searches"),
            F.count("position").alias("found"),
            F.expr("count_if(position = 1) AS found_first"),
            F.expr("avg(coalesce(1 / position, 0)) AS mean_reciprocal_rank"),
        )
    )
