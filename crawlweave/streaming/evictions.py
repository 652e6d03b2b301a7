"""Evict URLs based on streaming failure updates and maintain an eviction log."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.jobs import side_tables
from crawlweave.jobs.maintenance import Eviction
from crawlweave.operators.maintenance import FATAL
from crawlweave.plans.frames import union_all, upsert
from crawlweave.plans.lineage import materialize
from crawlweave.plans.ordering import top_k_per_group
from crawlweave.plans.skew import lookup_join
from crawlweave.schemas import STORE_TABLES
from crawlweave.sources.snapshots import Snapshot
from crawlweave.sources.store import Store
from crawlweave.state import CrawlState

_LOG_SCHEMA = (
    "url_id bigint, url string, evicted_at timestamp_ntz, update_id bigint, "
    "links_lost bigint, had_page boolean"
)


def eviction_log(snapshot: Snapshot) -> DataFrame:
    """Return one row per evicted URL, with its earliest fatal update.

    ``links_lost`` counts all its links removed by eviction, whichever endpoint was evicted first.
    """
    return snapshot.read(side_tables.EVICTION_LOG, _LOG_SCHEMA)


def evict_delivery(snapshot: Snapshot, updates: DataFrame) -> Store:
    """Apply a micro-batch of failure updates to the store and its ``eviction_log``."""
    eviction = Eviction.plan(Store(snapshot.partitioned()), updates)
    endpoints = _get_removed_link_endpoints(eviction.store.state, eviction.evicted)
    store = eviction.store.narrowed(
        {
            side_tables.REMOVED_LINKS: union_all([endpoints, eviction.evicted]).select(
                "id"
            ),
            side_tables.EVICTION_LOG: eviction.fresh_updates.filter(FATAL).select(
                "url"
            ),
        }
    )
    eviction = replace(eviction, store=store)
    # Running count per URL of links removed by the eviction of either endpoint.
    previous_counts = store.snapshot.read(
        side_tables.REMOVED_LINKS, "id bigint, links bigint"
    )
    removed_counts = materialize(
        union_all([previous_counts, endpoints])
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )
    return eviction.publish(
        {
            side_tables.EVICTION_LOG: _merge_eviction_log(
                eviction_log(store.snapshot), eviction, removed_counts
            ),
            side_tables.REMOVED_LINKS: removed_counts.join(
                eviction.evicted, "id", "anti"
            ),
        }
    )


def _get_removed_link_endpoints(state: CrawlState, evicted: DataFrame) -> DataFrame:
    """Return one row per endpoint of each link to or from ``evicted``; self-links count once."""
    links = state.links
    id_cols = STORE_TABLES["links"].url_ids
    for id_col in id_cols:
        links = lookup_join(
            links,
            evicted.selectExpr(f"id AS {id_col}", f"true AS {id_col}_gone"),
            id_col,
            "left",
        )
    removed_links = links.filter(" OR ".join(f"{id_col}_gone" for id_col in id_cols))
    return removed_links.select(
        F.explode(F.array_distinct(F.array(*id_cols))).alias("id"),
        F.expr("1L AS links"),
    )


def _merge_eviction_log(
    log: DataFrame, eviction: Eviction, removed_counts: DataFrame
) -> DataFrame:
    """Add new evictions and backdate existing entries when an earlier fatal update arrives late."""
    causes = eviction.fresh_updates.filter(FATAL).groupBy("url")
    causes = causes.agg(
        F.expr("min(struct(reported_at AS evicted_at, update_id)) AS cause")
    )
    pages = eviction.store.state.pages.selectExpr("url_id AS id", "true AS had_page")
    new_entries = (
        eviction.evicted.join(causes, "url")
        .join(removed_counts, "id", "left")
        .join(pages, "id", "left")
        .fillna({"links": 0, "had_page": False})
        .selectExpr("id AS url_id", "url", "cause.*", "links AS links_lost", "had_page")
    )
    backdated_entries = (
        top_k_per_group(
            log.join(causes, "url"), ["url"], ["evicted_at", "update_id"], 1
        )
        .filter("cause < struct(evicted_at, update_id)")
        .select("url_id", "url", "cause.*", "links_lost", "had_page")
    )
    return upsert(log, backdated_entries, "url_id").unionByName(new_entries)
