"""Queries that compute link ranks or read the published ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.jobs import ranking
from crawlweave.operators.graph import centrality, hosts, pagerank, standings
from crawlweave.operators.graph.pagerank import RankSettings
from crawlweave.operators.graph.resolution import (
    resolve_destination_ids,
    get_link_edges,
)
from crawlweave.plans.frames import union_all
from crawlweave.queries.trial import LOAD_TIME, create_sandbox_store
from crawlweave.sources.tables import DataFolder

SWEEP_SETTINGS = {
    "low": RankSettings(damping=0.5, epsilon=0.000001),
    "high": RankSettings(damping=0.95, epsilon=0.001),
    "capped": RankSettings(max_iterations=3),
}


def refresh_page_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the engine's PageRank, replace the published ranks, and return them."""
    return ranking.refresh_ranks(
        create_sandbox_store(DataFolder(spark, data_dir))
    ).state.ranks


def evict_then_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evict dead URLs, recompute PageRank, and return the published ranks."""
    data = DataFolder(spark, data_dir)
    return ranking.evict_and_rank(
        create_sandbox_store(data), data.read("failure_updates")
    ).state.ranks


def crawl_to_top_ranked(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Load the staged pages, recompute PageRank, and return the top 20 URLs."""
    data = DataFolder(spark, data_dir)
    store = ranking.load_and_rank(
        create_sandbox_store(data), data.read("staged_pages"), now
    )
    return standings.get_top_ranked_deterministic(store.state)


def pagerank_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uniform initial ranks for all URLs, including aliases and uncrawled URLs."""
    urls = DataFolder(spark, data_dir).read("crawl_urls")
    return pagerank.initialize_ranks(urls, urls.count())


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration from uniform ranks, which gives a source-weighted in-degree."""
    state = DataFolder(spark, data_dir).state
    return pagerank.pagerank(state, RankSettings(max_iterations=1)).ranks


def rank_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much one iteration changes the published ranks, as a cheap staleness check."""
    state = DataFolder(spark, data_dir).state
    result = pagerank.pagerank(state, RankSettings(max_iterations=1), warm_start=True)
    return pagerank.compute_rank_delta(result.ranks, state.ranks)


def pagerank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PageRank convergence: ranked URL count, remaining mass and delta per iteration."""
    return pagerank.pagerank(DataFolder(spark, data_dir).state).report()


def pagerank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start PageRank from the published ranks and return the ranks and iteration count."""
    result = pagerank.pagerank(DataFolder(spark, data_dir).state, warm_start=True)
    return result.ranks.withColumn("iterations", F.lit(result.iterations))


def pagerank_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank for each of ``SWEEP_SETTINGS`` to tune damping, tolerance and max iterations."""
    results = pagerank.pagerank_sweep(DataFolder(spark, data_dir).state, SWEEP_SETTINGS)
    return union_all(
        result.ranks.selectExpr(
            f"'{name}' AS setting", "*", f"{result.iterations} AS iterations"
        )
        for name, result in results.items()
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recomputed and published ranks to show which URLs enter, drop out, rise or fall."""
    state = DataFolder(spark, data_dir).state
    return standings.compare_rankings(state.ranks, pagerank.pagerank(state).ranks)


def rank_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the iteration at which each unranked URL drops out and whether it has a page."""
    state = DataFolder(spark, data_dir).state
    page_flags = state.pages.selectExpr("url_id", "true AS has_page")
    return (
        pagerank.find_rank_dropouts(state)
        .join(page_flags, "url_id", "left")
        .fillna({"has_page": False})
    )


def pagerank_mass_conserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard PageRank, in which every URL has a rank and the ranks sum to 1."""
    state = DataFolder(spark, data_dir).state
    return centrality.compute_random_walk_rank(get_link_edges(state), state.urls).toDF(
        "url_id", "rank"
    )


def trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TrustRank from trusted seed pages, so link farms cannot generate their own rank."""
    data = DataFolder(spark, data_dir)
    seed_ids = resolve_destination_ids(data.state, data.requested("trust"))
    return centrality.compute_random_walk_rank(
        get_link_edges(data.state), seed_ids
    ).toDF("url_id", "trust")


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by the links between them, for allocating crawl budget."""
    return hosts.compute_host_rank(DataFolder(spark, data_dir).state)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each URL."""
    edges = get_link_edges(DataFolder(spark, data_dir).state, self_loops=False)
    return centrality.compute_hits_scores(edges).withColumnRenamed("id", "url_id")


def top_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 URLs by published rank."""
    return standings.get_top_ranked(DataFolder(spark, data_dir).state)


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ranked URL's position overall and within its host."""
    return standings.compute_rank_positions(DataFolder(spark, data_dir).state)


def approx_rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rank percentiles that divide URLs into tiers."""
    return standings.compute_rank_percentiles(DataFolder(spark, data_dir).state)
