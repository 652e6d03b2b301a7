"""Reports on URL aliases created by canonical links and redirects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.graph.components import label_connected_components
from crawlweave.operators.graph.resolution import (
    get_destination_aliases,
    get_source_aliases,
)
from crawlweave.plans.lineage import materialize
from crawlweave.plans.skew import lookup_join
from crawlweave.state import CrawlState


def canonical_aliases(urls: DataFrame) -> DataFrame:
    """Each ``alias_url`` with the ``canonical_url`` it names and that one's ``alias_count``."""
    aliases = urls.filter("canonical_url_id != id").selectExpr(
        "url AS alias_url", "canonical_url_id AS id"
    )
    canonicals = (
        aliases.groupBy("id")
        .agg(F.count("*").alias("alias_count"))
        .join(urls.selectExpr("id", "url AS canonical_url"), "id")
    )
    return lookup_join(aliases, canonicals, "id").select(
        "alias_url", "canonical_url", "alias_count"
    )


def stale_alias_pages(state: CrawlState) -> DataFrame:
    """Return pages still stored under a URL that now resolves to a different ``resolved_url_id``.

    ``cause`` is 'redirect' or 'canonical'. ``same_content`` indicates whether the content matches
    the page stored under the resolved URL, and is null if there is no such page.
    """
    aliases = materialize(get_destination_aliases(state).filter("stand_for != url_id"))
    pages = state.pages.select("url_id", "content")
    target_ids = aliases.selectExpr("stand_for AS url_id").distinct()
    targets = pages.join(target_ids, "url_id").selectExpr(
        "url_id AS stand_for", "content AS current"
    )
    return lookup_join(
        pages.join(aliases, "url_id"), targets, "stand_for", "left"
    ).selectExpr(
        "url_id",
        "stand_for AS resolved_url_id",
        "IF(redirected, 'redirect', 'canonical') AS cause",
        "content = current AS same_content",
    )


def alias_groups(state: CrawlState) -> DataFrame:
    """Group URLs transitively connected by redirects and canonicals, and add per-group totals."""
    edges = get_source_aliases(state).union(
        state.redirects["source_url_id", "destination_url_id"]
    )
    members = materialize(
        label_connected_components(edges.toDF("source", "destination"))
    )
    members = members.withColumnRenamed("id", "url_id")
    groups = (
        members.join(
            state.pages.selectExpr("url_id", "true AS has_page"), "url_id", "left"
        )
        .join(state.ranks, "url_id", "left")
        .groupBy("label")
        .agg(
            F.min("url_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.count("has_page").alias("group_pages"),
            F.expr("coalesce(sum(rank), 0D) AS group_rank"),
        )
    )
    return lookup_join(members, groups, "label").drop("label")
