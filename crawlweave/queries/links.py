"""Queries on the link graph and its aliases."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.operators.graph import (
    aliases,
    cocitation,
    communities,
    components,
    hosts,
    link_reports,
    resolution,
    traversal,
    triangles,
)
from crawlweave.operators.graph.resolution import get_link_edges
from crawlweave.operators.ingest import payloads
from crawlweave.plans.skew import lookup_join
from crawlweave.sources.tables import DataFolder


def resolve_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each URL to its resolved IDs as a link source and as a link destination."""
    return resolution.resolve_urls(DataFolder(spark, data_dir).state)


def resolved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve links through redirects and canonical URLs, and register the SQL views."""
    resolution.register_views(DataFolder(spark, data_dir).state)
    return spark.table("resolved_links")


def outgoing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's out-degree in the resolved graph, and register the SQL views."""
    resolution.register_views(DataFolder(spark, data_dir).state)
    return spark.table("outgoing_links")


def link_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored backlinks and outlinks for the URLs requested by operators."""
    data = DataFolder(spark, data_dir)
    return link_reports.link_neighbors(data.state, data.read("url_requests"))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing and redirected links per source URL."""
    return link_reports.broken_links(DataFolder(spark, data_dir).state)


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored pages that no other URL links to, directly or through an alias."""
    return link_reports.orphan_pages(DataFolder(spark, data_dir).state)


def canonical_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the aliases of each canonical URL."""
    return aliases.canonical_aliases(DataFolder(spark, data_dir).read("crawl_urls"))


def stale_alias_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that are still stored and searchable under URLs that have become aliases."""
    return aliases.stale_alias_pages(DataFolder(spark, data_dir).state)


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs connected by aliases, with each group's page count and total rank."""
    return aliases.alias_groups(DataFolder(spark, data_dir).state)


def follow_redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find final redirect targets and redirect loops, which single-hop resolution misses."""
    return traversal.follow_redirects(
        DataFolder(spark, data_dir).read("crawl_redirects")
    )


def host_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the resolved graph by host to show reciprocal linking between hosts."""
    return hosts.build_host_link_graph(DataFolder(spark, data_dir).state)


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related pages for each page, ranked by co-citation similarity."""
    state = DataFolder(spark, data_dir).state
    page_ids = state.pages.selectExpr("url_id AS destination")
    page_edges = lookup_join(
        get_link_edges(state, self_loops=False), page_ids, "destination"
    )
    column_mapping = {"id": "url_id", "partner": "related_url_id"}
    return cocitation.related_pages(page_edges).withColumnsRenamed(column_mapping)


def link_farm_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's reciprocal link count and local clustering coefficient."""
    edges = get_link_edges(DataFolder(spark, data_dir).state, self_loops=False)
    return triangles.compute_neighborhood_density(edges).withColumnRenamed(
        "id", "url_id"
    )


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    state = DataFolder(spark, data_dir).state
    components_df = components.connected_components(
        state.urls.select("id"), get_link_edges(state)
    )
    return components_df.withColumnRenamed("id", "url_id")


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and classify each URL relative to the largest one."""
    state = DataFolder(spark, data_dir).state
    scc_df = components.strongly_connected_components(
        state.urls.select("id"), get_link_edges(state)
    )
    return scc_df.withColumnRenamed("id", "url_id")


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely linked URL communities for partitioning the crawl and reviewing link rings.

    Returns one row per URL. A URL with no neighbors forms a singleton community.
    """
    state = DataFolder(spark, data_dir).state
    members = communities.link_communities(get_link_edges(state, self_loops=False))
    return (
        state.urls.select("id")
        .join(members, "id", "left")
        .selectExpr(
            "id AS url_id",
            "coalesce(community_id, id) AS community_id",
            "coalesce(community_size, 1) AS community_size",
            "coalesce(internal_edges, 0) AS internal_edges",
            "coalesce(internal_share, 0) AS internal_share",
        )
    )


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reachable URL's hop count from the nearest trusted seed page."""
    data = DataFolder(spark, data_dir)
    seed_ids = resolution.resolve_destination_ids(data.state, data.requested("trust"))
    depths = traversal.compute_link_depths(get_link_edges(data.state), seed_ids)
    return depths.selectExpr("id AS url_id", "depth", "start AS start_url_id")


def approx_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many URLs can reach each URL within three hops."""
    edges = get_link_edges(DataFolder(spark, data_dir).state, self_loops=False)
    return traversal.supporters(edges).withColumnRenamed("id", "url_id")


def approx_referring_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct external hosts that link to each URL."""
    return hosts.referring_hosts(DataFolder(spark, data_dir).state)


def approx_hot_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent link targets in the accepted batches."""
    checked_batches = payloads.check_batches(
        DataFolder(spark, data_dir).read("crawl_batches")
    )
    return link_reports.hot_link_targets(payloads.accepted(checked_batches))
