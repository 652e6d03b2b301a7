"""Host-level aggregations of the link graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlweave.functions.addresses import extract_host
from crawlweave.operators.graph.centrality import compute_random_walk_rank
from crawlweave.operators.graph.pagerank import RankSettings
from crawlweave.operators.graph.resolution import get_link_edges
from crawlweave.plans.lineage import materialize
from crawlweave.plans.skew import lookup_join
from crawlweave.state import CrawlState


def get_external_edges(state: CrawlState) -> DataFrame:
    """Return resolved edges from a ``source_host`` to a different or null ``destination_host``."""
    edges = get_link_edges(state, self_loops=False)
    for endpoint in ("source", "destination"):
        hosts = state.urls.select(
            F.col("id").alias(endpoint), extract_host("url").alias(f"{endpoint}_host")
        )
        edges = lookup_join(edges, hosts, endpoint)
    return edges.filter(
        "source_host IS NOT NULL AND source_host IS DISTINCT FROM destination_host"
    )


def build_host_link_graph(state: CrawlState) -> DataFrame:
    """Count edges, distinct URLs on each side and reverse edges for each ordered host pair."""
    host_columns = ("source_host", "destination_host")
    host_pair_window = Window.partitionBy(
        F.least(*host_columns), F.greatest(*host_columns)
    )
    return (
        get_external_edges(state)
        .filter("destination_host IS NOT NULL")
        .groupBy(*host_columns)
        .agg(
            F.count("*").alias("edges"),
            F.count_distinct("source").alias("source_urls"),
            F.count_distinct("destination").alias("destination_urls"),
        )
        .withColumn(
            "edges_back", F.sum("edges").over(host_pair_window) - F.col("edges")
        )
    )


def compute_host_rank(
    state: CrawlState, settings: RankSettings = RankSettings()
) -> DataFrame:
    """Rank every ``host`` by a random walk over the weighted host graph. Ranks sum to 1."""
    weights = materialize(
        get_external_edges(state)
        .filter("destination_host IS NOT NULL")
        .groupBy("source_host", "destination_host")
        .count()
        .toDF("source", "destination", "weight")
    )
    totals = weights.groupBy("source").agg(F.sum("weight").alias("total"))
    edges = lookup_join(weights, totals, "source").selectExpr(
        "source", "destination", "weight / total AS share"
    )
    hosts = state.urls.select(extract_host("url").alias("id")).distinct().dropna()
    return compute_random_walk_rank(edges, hosts, settings).withColumnRenamed(
        "id", "host"
    )


def referring_hosts(state: CrawlState, precision: int = 13) -> DataFrame:
    """Count inbound ``external_edges`` and estimate distinct referring hosts per ``url_id``.

    The HyperLogLog sketch is nearly exact at low cardinality and uses at most ``2 ** precision``
    bytes; the default gives a standard error of about 1%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("source_host", precision))
    return (
        get_external_edges(state)
        .groupBy(F.col("destination").alias("url_id"))
        .agg(
            F.count("*").alias("external_edges"),
            F.least(estimate, F.count("*")).alias("referring_hosts"),
        )
    )
