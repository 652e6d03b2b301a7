"""Queries over the ranks table: top-k URLs, positions, percentiles and rank changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.functions.addresses import extract_host
from crawlweave.plans.lineage import materialize_measured
from crawlweave.plans.ordering import top_k_overall, with_running_aggregates
from crawlweave.plans.skew import lookup_join
from crawlweave.state import CrawlState

TIER_PERCENTILES = (10, 25, 50, 75, 90, 95, 99)


def get_top_ranked(state: CrawlState, k: int = 100) -> DataFrame:
    """Return the top ``k`` URLs by rank with their page titles, breaking ties by id."""
    top_k = top_k_overall(state.ranks, [F.desc("rank"), "url_id"], k)
    ranked_urls = state.urls.selectExpr("id AS url_id", "url").join(top_k, "url_id")
    return _with_titles(ranked_urls, top_k, state).select(
        "position", "url_id", "url", "title", "rank"
    )


def get_top_ranked_deterministic(state: CrawlState, k: int = 20) -> DataFrame:
    """Like ``get_top_ranked``, but reproducible across stores of the same crawl.

    Ranks are compared to nine significant digits, beyond which they depend on summation order.
    Ties are broken by URL because ids depend on load order.
    """
    ranked_urls = state.ranks.join(
        state.urls.selectExpr("id AS url_id", "url"), "url_id"
    )
    top_k = top_k_overall(
        ranked_urls, [F.expr("double(format_string('%.8e', rank))").desc(), "url"], k
    )
    return _with_titles(top_k, top_k, state).select("position", "url", "title", "rank")


def compute_rank_positions(state: CrawlState) -> DataFrame:
    """Compute each ranked URL's global ``position`` and ``percentile``, and its ``host_position``.

    Tied ranks share a position. Positions are computed over the distinct ranks of each host and of
    the whole crawl. The latter uses the empty string as a sentinel key, since no host is empty.
    """
    hosts = state.urls.select(
        F.col("id").alias("url_id"), extract_host("url").alias("host")
    )
    ranked, metrics = materialize_measured(
        state.ranks.join(hosts, "url_id"), rows=F.count("*")
    )
    rank_counts = (
        ranked.selectExpr("explode(array_compact(array('', host))) AS host", "rank")
        .groupBy("host", "rank")
        .count()
    )
    running_counts = with_running_aggregates(
        rank_counts, ["host"], [F.desc("rank")], above=("sum", "count")
    )
    global_positions = running_counts.filter("host = ''").selectExpr(
        "rank",
        "above + 1 AS position",
        f"100D * ({metrics['rows']} - above) / {max(metrics['rows'], 1)} AS percentile",
    )
    host_positions = running_counts.filter("host != ''").selectExpr(
        "host", "rank", "above + 1 AS host_position"
    )
    joined = lookup_join(
        lookup_join(ranked, global_positions, "rank"),
        host_positions,
        ["host", "rank"],
        "left",
    )
    return joined.select("url_id", "host", "position", "host_position", "percentile")


def compute_rank_percentiles(
    state: CrawlState,
    percentiles: Sequence[int] = TIER_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate the ``rank`` at each ``percent``, separately for URLs with and without a page.

    The quantile sketch's position error is at most about ``urls / accuracy`` rows per group.
    """
    quantiles = F.percentile_approx(
        "rank", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        state.ranks.join(
            state.pages.selectExpr("url_id", "true AS has_page"), "url_id", "left"
        )
        .fillna({"has_page": False})
        .groupBy("has_page")
        .agg(F.count("*").alias("urls"), quantiles.alias("rank"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select("has_page", "urls", F.inline(F.arrays_zip("percent", "rank")))
        .select("has_page", "percent", "urls", "rank")
    )


def compare_rankings(old: DataFrame, new: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare each URL's rank across two rankings, normalizing each ranking by its total.

    The ``status`` is 'entered', 'dropped', 'rose' or 'fell' (by more than ``factor``), or 'steady'.
    """
    joined = old.selectExpr("url_id", "rank AS old_rank").join(
        new.selectExpr("url_id", "rank AS new_rank"), "url_id", "full"
    )
    old_share = F.col("old_rank") / old.agg(F.sum("rank")).scalar()
    new_share = F.col("new_rank") / new.agg(F.sum("rank")).scalar()
    status = (
        F.when(F.isnull("old_rank"), "entered")
        .when(F.isnull("new_rank"), "dropped")
        .when(new_share > old_share * factor, "rose")
        .when(new_share < old_share / factor, "fell")
        .otherwise("steady")
    )
    return joined.withColumn("status", status)


def _with_titles(df: DataFrame, url_ids: DataFrame, state: CrawlState) -> DataFrame:
    """Add page titles, semi-joining on the small ``url_ids`` set to avoid shuffling the pages."""
    titles = state.pages.select("url_id", "title").join(
        url_ids.select("url_id"), "url_id", "semi"
    )
    return df.join(titles, "url_id", "left")
