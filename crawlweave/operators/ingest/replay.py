"""Replay batches and failure updates in timestamp order without iterating over them.

A fatal update deletes a URL regardless of its history, so only mentions after the last one affect
its final row. The regular merge handles those mentions. On timestamp ties, batches apply first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.ingest.addresses import UrlLookup, build_url_lookup, mentions
from crawlweave.operators.ingest.merge import merge_records
from crawlweave.operators.maintenance import (
    FATAL,
    delete_urls,
    last_reports,
    set_counters,
)
from crawlweave.plans.concurrency import run_concurrently
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import materialize
from crawlweave.plans.ordering import with_running_aggregates
from crawlweave.plans.sieve import sparse_left_join, prefilter_by_keys, without
from crawlweave.plans.skew import lookup_join
from crawlweave.state import CrawlState


@dataclass(frozen=True, eq=False)
class ReplayResult:
    """The final ``state``, its URL lookup (``book``) and ``evictions`` per fatally failed URL."""

    state: CrawlState
    book: UrlLookup
    evictions: DataFrame


def replay(state: CrawlState, records: DataFrame, updates: DataFrame) -> ReplayResult:
    """Apply accepted ``records`` and failure ``updates`` to ``state``.

    An evicted URL that appears in a later batch is reinserted with a new id and no history.
    """
    reported_urls = prefilter_by_keys(state.urls.select("url", "id"), updates, "url")
    reports = materialize(last_reports(updates).join(reported_urls, "url", "left"))
    fatal_urls = reports.filter("last_fatal_at IS NOT NULL")
    url_mentions = sparse_left_join(
        mentions(records), fatal_urls.select("url", "last_fatal_at"), "url"
    )
    before_eviction = F.expr("(received_at <= last_fatal_at) IS TRUE")
    fatal_events = updates.filter(FATAL).selectExpr(
        "url", "reported_at AS at", "true AS fatal"
    )

    evictions, redirect_resets, evicted_ids, last_id = run_concurrently(
        records.sparkSession,
        [
            lambda: _count_evictions(
                url_mentions.filter(before_eviction), fatal_events, fatal_urls
            ),
            lambda: _get_redirect_resets(state, records, fatal_events, fatal_urls),
            lambda: materialize(fatal_urls.filter("id IS NOT NULL").select("id")),
            state.highest_id,
        ],
    )
    lookup = build_url_lookup(
        without(state.urls, evicted_ids, "id"),
        last_id,
        union_all([url_mentions.filter(~before_eviction), redirect_resets]),
    )
    merged = delete_urls(merge_records(state, records, lookup), evicted_ids)
    urls = set_counters(merged.urls, _get_latest_failure_counts(reports, lookup))
    return ReplayResult(merged.replace(urls=urls), lookup, evictions)


def _build_event_timeline(events: DataFrame, fatal_events: DataFrame) -> DataFrame:
    """Return one row per ``url`` and timestamp ``at``, with ``event`` and ``fatal`` flags and the
    time each last occurred before that row."""
    timeline = (
        union_all([events.selectExpr("url", "at", "true AS event"), fatal_events])
        .groupBy("url", "at")
        .agg(F.expr("count(event) > 0 AS event"), F.expr("count(fatal) > 0 AS fatal"))
    )
    return with_running_aggregates(
        timeline,
        ["url"],
        ["at"],
        event_before=("max", "IF(event, at, NULL)"),
        fatal_before=("max", "IF(fatal, at, NULL)"),
    )


def _count_evictions(
    url_mentions: DataFrame, fatal_events: DataFrame, fatal_urls: DataFrame
) -> DataFrame:
    """Count fatal updates whose URL was still stored or was mentioned since the previous one."""
    timeline = _build_event_timeline(
        url_mentions.selectExpr("url", "received_at AS at"), fatal_events
    ).filter("fatal")
    was_mentioned = "event OR (event_before IS NOT NULL AND (fatal_before >= event_before) IS NOT TRUE)"
    counts = timeline.groupBy("url").agg(
        F.expr(f"count_if({was_mentioned}) AS after_mention"),
        F.expr(
            f"count_if(fatal_before IS NULL AND NOT ({was_mentioned})) AS if_stored"
        ),
    )
    return counts.join(fatal_urls, "url").selectExpr(
        "url", "after_mention + IF(id IS NULL, 0, if_stored) AS evictions"
    )


def _get_redirect_resets(
    state: CrawlState,
    records: DataFrame,
    fatal_events: DataFrame,
    fatal_urls: DataFrame,
) -> DataFrame:
    """Build mentions that clear a redirect just before its next write if its target was evicted.

    That write then creates a new redirect with its own ``created_at``.
    """
    writes = records.filter("writes_redirect").selectExpr(
        "old_url AS url", "url AS target", "received_at", "version"
    )
    writes = lookup_join(
        writes, fatal_urls.select("url", "last_fatal_at"), "url", "left"
    )
    writes = writes.filter("(received_at <= last_fatal_at) IS NOT TRUE").drop(
        "last_fatal_at"
    )
    sources = state.urls.selectExpr("id AS source_url_id", "url")
    orphaned_redirects = state.redirects.join(
        fatal_urls.selectExpr("id AS destination_url_id", "url AS target"),
        "destination_url_id",
    ).join(
        prefilter_by_keys(sources, state.redirects, "source_url_id"), "source_url_id"
    )

    previous_targets = with_running_aggregates(
        union_all([writes, orphaned_redirects.select("url", "target")]),
        ["url"],
        ["version"],
        previous=("max", "struct(version, target, received_at)"),
    ).selectExpr(
        "url AS source",
        "version",
        "received_at AS at",
        "previous.target AS url",
        "previous.received_at AS since",
    )
    candidates = materialize(
        lookup_join(previous_targets, fatal_urls.select("url"), "url", "semi")
    )
    resets = lookup_join(
        candidates, _build_event_timeline(candidates, fatal_events), ["url", "at"]
    ).filter("fatal_before IS NOT NULL AND (fatal_before < since) IS NOT TRUE")
    return resets.selectExpr(
        "source AS url", "at AS received_at", "version - 1 AS clear_version"
    )


def _get_latest_failure_counts(reports: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Return each URL's latest failure count, if the URL existed then and was not crawled later."""
    entries = lookup.rows.selectExpr(
        "url", "id AS book_id", "is_new", "first_seen_at", "crawled_at"
    )
    return (
        reports.join(entries, "url", "left")
        .filter(
            "IF(is_new, first_seen_at <= reported_at, id IS NOT NULL AND last_fatal_at IS NULL)"
        )
        .filter("(crawled_at > reported_at) IS NOT TRUE")
        .selectExpr("coalesce(book_id, id) AS id", "failed_tries")
    )
