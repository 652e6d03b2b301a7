"""Single-hop link resolution through redirects and canonicals, with separate rules per endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.maintenance import ids_of
from crawlweave.plans.skew import lookup_join
from crawlweave.state import CrawlState


def get_source_aliases(state: CrawlState) -> DataFrame:
    """Map non-canonical URLs to the canonical id (``stand_for``) to use as a link source."""
    aliased_urls = state.urls.filter("canonical_url_id != id")
    return aliased_urls.selectExpr("id AS url_id", "canonical_url_id AS stand_for")


def get_destination_aliases(state: CrawlState) -> DataFrame:
    """Map URLs with a redirect or canonical to the id (``stand_for``) to use as a link destination.

    The order of precedence is the redirect target's canonical, the redirect target, then the URL's
    own canonical. ``redirected`` is true if the alias comes from a redirect.
    """
    canonicals = get_source_aliases(state)
    targets = state.redirects.selectExpr(
        "source_url_id", "destination_url_id AS url_id"
    )
    resolved_targets = lookup_join(targets, canonicals, "url_id", "left").selectExpr(
        "source_url_id AS url_id", "coalesce(stand_for, url_id) AS lands_on"
    )
    return resolved_targets.join(canonicals, "url_id", "full").selectExpr(
        "url_id",
        "coalesce(lands_on, stand_for) AS stand_for",
        "lands_on IS NOT NULL AS redirected",
    )


def resolve(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace aliased ids in ``column`` with their target ids.

    The lookup side of the join holds only aliases, which are a small fraction of all URLs.
    """
    mapping = aliases.selectExpr(f"url_id AS {column}", "stand_for")
    resolved = lookup_join(df, mapping, column, "left")
    return resolved.withColumn(column, F.coalesce("stand_for", column)).select(
        df.columns
    )


def resolve_urls(state: CrawlState) -> DataFrame:
    """Return the resolved ``as_source_id`` and ``as_destination_id`` for every ``url_id``."""
    return (
        state.urls.selectExpr(
            "id AS url_id", "coalesce(canonical_url_id, id) AS as_source_id"
        )
        .join(get_destination_aliases(state), "url_id", "left")
        .selectExpr(
            "url_id", "as_source_id", "coalesce(stand_for, url_id) AS as_destination_id"
        )
    )


def resolve_links(state: CrawlState) -> DataFrame:
    """Resolve both endpoints of each link and deduplicate. Self-loops are kept."""
    links = resolve(state.links, "source_url_id", get_source_aliases(state))
    return resolve(
        links, "destination_url_id", get_destination_aliases(state)
    ).distinct()


def count_outgoing_links(state: CrawlState) -> DataFrame:
    """Return the out-degree (``outbound_count``) of every source in the resolved graph."""
    return (
        resolve_links(state)
        .groupBy("source_url_id")
        .agg(F.count("*").alias("outbound_count"))
    )


def get_link_edges(state: CrawlState, self_loops: bool = True) -> DataFrame:
    """Return ``resolve_links`` as a (``source``, ``destination``) edge list for graph operators."""
    edges = resolve_links(state).selectExpr(
        "source_url_id AS source", "destination_url_id AS destination"
    )
    return edges if self_loops else edges.filter("source != destination")


def resolve_destination_ids(state: CrawlState, urls: DataFrame) -> DataFrame:
    """Resolve ``urls`` to distinct destination ``id``s, ignoring URLs that are not stored."""
    return resolve(
        ids_of(state.urls, urls), "id", get_destination_aliases(state)
    ).distinct()


def register_views(state: CrawlState) -> None:
    """Register the five tables, ``resolved_links`` and ``outgoing_links`` as temporary views."""
    for name, table in state.tables().items():
        table.createOrReplaceTempView(name)
    resolve_links(state).createOrReplaceTempView("resolved_links")
    count_outgoing_links(state).createOrReplaceTempView("outgoing_links")
