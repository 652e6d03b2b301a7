"""Streaming monitors for failure updates: host outages and recoveries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlweave.functions.addresses import extract_host
from crawlweave.functions.times import interval, epoch_seconds, timestamp
from crawlweave.plans.frames import union_all
from crawlweave.plans.ordering import with_running_aggregates
from crawlweave.plans.skew import lookup_join, unseen
from crawlweave.sources.snapshots import Snapshot
from crawlweave.streaming.crawl_monitors import (
    build_fetch_log_appends,
    fetch_log,
    find_unlogged_fetches,
)

# Maximum gap between a host's consecutive failures within one burst.
BURST_GAP = timedelta(minutes=30)
# Minimum number of distinct URLs for a burst to count as an outage.
MIN_OUTAGE_URLS = 3
# A fetch counts as a recovery if it occurs at most this long after a failure of the same URL.
RECOVERY_WINDOW = timedelta(hours=6)

_FAILURES_SCHEMA = (
    "update_id bigint, host string, url string, reported_at timestamp_ntz"
)
_BURSTS_SCHEMA = "host string, started_at timestamp_ntz, ended_at timestamp_ntz, failures bigint, urls bigint"
_RECOVERIES_SCHEMA = (
    "update_id bigint, url string, failed_tries smallint, reported_at timestamp_ntz, "
    "recovered_at timestamp_ntz"
)


def host_outages(snapshot: Snapshot) -> DataFrame:
    """Return failure bursts affecting at least ``MIN_OUTAGE_URLS`` URLs, including ongoing ones."""
    return snapshot.read("bursts", _BURSTS_SCHEMA).filter(f"urls >= {MIN_OUTAGE_URLS}")


def detect_outages(snapshot: Snapshot, updates: DataFrame) -> Snapshot:
    """Update ``host_outages``, recomputing only the bursts that new failures could affect."""
    draft = snapshot.draft()
    log = snapshot.read("failures", _FAILURES_SCHEMA)
    bursts = snapshot.read("bursts", _BURSTS_SCHEMA)
    with_host = (
        _filter_new_failures(updates, log)
        .withColumn("host", extract_host("url"))
        .dropna(subset="host")
    )
    new_failures = draft.append("failures", with_host.select(log.columns))

    cutoffs = new_failures.groupBy("host").agg(
        F.expr(f"min(reported_at) - {interval(BURST_GAP)} AS reach")
    )
    bursts_with_cutoff = lookup_join(bursts, cutoffs, "host", "left")
    reopened = bursts_with_cutoff.filter("ended_at >= reach").groupBy("host")
    reopened = reopened.agg(F.min("started_at").alias("since"))
    replayed = (
        lookup_join(log, reopened, "host").filter("reported_at >= since").drop("since")
    )
    unchanged = bursts_with_cutoff.filter("(ended_at >= reach) IS NOT TRUE").drop(
        "reach"
    )
    draft.replace(
        "bursts", unchanged.unionByName(find_bursts(new_failures.unionByName(replayed)))
    )
    return draft.publish()


def find_bursts(failures: DataFrame) -> DataFrame:
    """Sessionize each ``host``'s failures into bursts, splitting on gaps longer than ``BURST_GAP``.

    Such a gap cannot occur within a time bucket of that length, so the window function runs over a
    host's buckets instead of individual failures. The number of buckets is bounded by the time span.
    """
    bucket_expr = f"floor({epoch_seconds('reported_at')} / {int(BURST_GAP.total_seconds())}) AS slot"
    bucketed_failures = failures.selectExpr("host", "url", "reported_at", bucket_expr)
    host_window = Window.partitionBy("host").orderBy("slot")
    burst_starts = (
        bucketed_failures.groupBy("host", "slot")
        .agg(F.min("reported_at").alias("opens"), F.max("reported_at").alias("closes"))
        .withColumn("silence", F.col("opens") - F.lag("closes").over(host_window))
        .withColumn(
            "start", F.expr(f"IF(silence <= {interval(BURST_GAP)}, NULL, opens)")
        )
        .select("host", "slot", F.max("start").over(host_window).alias("started_at"))
    )
    return (
        lookup_join(bucketed_failures, burst_starts, ["host", "slot"])
        .groupBy("host", "started_at")
        .agg(
            F.max("reported_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("url").alias("urls"),
        )
    )


def both_feeds(updates: DataFrame, batches: DataFrame) -> DataFrame:
    """Union the two streams into rows with either an ``update`` or a ``batch`` struct."""
    return union_all(
        [
            updates.selectExpr("struct(*) AS update"),
            batches.selectExpr("struct(*) AS batch"),
        ]
    )


def failure_recoveries(snapshot: Snapshot) -> DataFrame:
    """Return each failure with ``recovered_at``, its URL's next fetch in the recovery window."""
    return snapshot.read("recoveries", _RECOVERIES_SCHEMA)


def match_recoveries(snapshot: Snapshot, delivery: DataFrame) -> Snapshot:
    """Update ``failure_recoveries`` from a micro-batch of ``both_feeds``.

    New failures are matched against all fetches in their recovery window, and existing failures
    only against new fetches. The table is partitioned by day, and only partitions that the
    micro-batch could affect are read and written.
    """
    max_delay = interval(RECOVERY_WINDOW)
    updates = delivery.dropna(subset="update").select("update.*")
    new_fetches = find_unlogged_fetches(
        snapshot, delivery.dropna(subset="batch").select("batch.*")
    )
    lookback_bounds = new_fetches.selectExpr(
        f"stack(2, received_at, received_at - {max_delay})"
    )
    partition_keys = updates.select("reported_at").union(lookback_bounds)
    snapshot = snapshot.partitioned().narrowed({"recoveries": partition_keys})
    existing = failure_recoveries(snapshot)
    new_failures = _filter_new_failures(updates, existing)
    # The log is stored in arrival order, so filtering on a literal timestamp skips older files.
    earliest = updates.agg(F.min("reported_at")).first()[0]
    recent = fetch_log(snapshot).filter(
        F.col("received_at") >= timestamp(earliest or datetime.max)
    )

    joined = lookup_join(
        existing, _time_range_by_url(new_fetches, "received_at"), "url", "left"
    )
    is_affected = F.expr(f"(reported_at BETWEEN first - {max_delay} AND last) IS TRUE")
    old_fetches = lookup_join(
        recent, _time_range_by_url(new_failures, "reported_at"), "url"
    ).filter(f"received_at BETWEEN first AND last + {max_delay}")
    failures = union_all(
        [new_failures, joined.filter(is_affected).select(existing.columns)]
    )
    fetches = union_all([new_fetches, old_fetches]).select("url", "received_at")

    # Sort by descending time with failures first on ties, so a simultaneous fetch is not a recovery.
    timeline = with_running_aggregates(
        union_all([failures, fetches]),
        ["url"],
        [
            F.coalesce("reported_at", "received_at").desc(),
            F.asc_nulls_last("update_id"),
        ],
        next_fetch=("min", "received_at"),
    )
    recovery_time = F.expr(
        f"IF(next_fetch <= reported_at + {max_delay}, next_fetch, NULL)"
    )
    matched = timeline.dropna(subset="update_id").withColumn(
        "recovered_at", F.least("recovered_at", recovery_time)
    )
    merged = union_all(
        df.select(existing.columns) for df in (joined.filter(~is_affected), matched)
    )
    return snapshot.publish(
        {"recoveries": merged}, append=build_fetch_log_appends(new_fetches)
    )


def _filter_new_failures(updates: DataFrame, processed: DataFrame) -> DataFrame:
    failures = updates.filter("failed_tries > 0 AND url IS NOT NULL")
    return unseen(failures, processed, "update_id").distinct()


def _time_range_by_url(df: DataFrame, time_col: str) -> DataFrame:
    return df.groupBy("url").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
