"""Streaming monitors for crawl batches: throughput, URL discovery and content changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.functions.times import hour_start, event_version
from crawlweave.operators.ingest import payloads
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import materialize
from crawlweave.plans.ordering import with_running_aggregates
from crawlweave.plans.skew import lookup_join, unseen
from crawlweave.sources.snapshots import Snapshot, Tables
from crawlweave.sources.store import Store

_COUNT_COLUMNS = ("batches", "rejected_batches", "records", "kept_records")
_THROUGHPUT_SCHEMA = "hour_start timestamp_ntz, crawler string, " + ", ".join(
    f"{n} bigint" for n in _COUNT_COLUMNS
)
_DISCOVERED_URLS_SCHEMA = (
    "url string, first_seen_at timestamp_ntz, batch_id bigint, only_linked boolean"
)
_FETCH_LOG_SCHEMA = "url string, batch_id bigint, received_at timestamp_ntz, version decimal(38, 0), digest binary"
_CONTENT_CHANGES_SCHEMA = (
    "url string, fetches bigint, changes bigint, last_fetched_at timestamp_ntz, "
    "last_changed_at timestamp_ntz, version decimal(38, 0), digest binary"
)


def hourly_throughput(snapshot: Snapshot) -> DataFrame:
    """Return counts of batches (total, rejected) and records (total, kept) by hour and crawler."""
    return snapshot.read("hours", _THROUGHPUT_SCHEMA)


def count_throughput(snapshot: Snapshot, batches: DataFrame) -> Snapshot:
    """Update ``hourly_throughput``, skipping batches that were already counted."""
    draft = snapshot.draft()
    new_batches = unseen(
        batches, snapshot.read("counted_batches", "batch_id bigint"), "batch_id"
    )
    batch_counts = (
        payloads.check_batches(new_batches)
        .fillna({"crawler": "unknown"})
        .groupBy("batch_id", hour_start("received_at").alias("hour_start"), "crawler")
        .agg(
            F.expr("1L AS batches"),
            F.expr("bigint(max(rejected)) AS rejected_batches"),
            F.expr(f"count_if(position != {payloads.NO_RECORD}) AS records"),
            F.expr("count_if(kept AND NOT rejected) AS kept_records"),
        )
    )
    new_counts = draft.append("counted_batches", batch_counts).drop("batch_id")
    grouped = (
        hourly_throughput(snapshot)
        .unionByName(new_counts)
        .groupBy("hour_start", "crawler")
    )
    draft.replace(
        "hours", grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return draft.publish()


def discovered_urls(snapshot: Snapshot) -> DataFrame:
    """Return each new URL with the batch it was first seen in and its ``only_linked`` flag."""
    return snapshot.read("discovered", _DISCOVERED_URLS_SCHEMA)


def urls_known_at_start(
    spark: SparkSession, store_path: str, monitor_path: str
) -> DataFrame:
    """Return the store's URLs as of the monitor's first run, pinned across restarts."""
    monitor = Snapshot.latest(spark, monitor_path)
    if "store_version" not in monitor.properties:
        monitor = monitor.publish(
            store_version=Store.existing(spark, store_path).snapshot.version
        )
    return Store(
        Snapshot.at(spark, store_path, monitor.properties["store_version"])
    ).state.urls


def discover_addresses(
    snapshot: Snapshot, batches: DataFrame, known: DataFrame
) -> Snapshot:
    """Upsert the URLs in ``batches`` that are not in ``known`` into ``discovered_urls``."""
    record_urls_expr = "array(url, old_url, canonical_url)"
    urls = payloads.accepted(payloads.check_batches(batches)).selectExpr(
        "received_at AS first_seen_at",
        "batch_id",
        f"posexplode(concat({record_urls_expr}, coalesce(links, array()))) AS (place, url)",
    )
    urls = urls.dropna(subset="url").withColumn("only_linked", F.expr("place >= 3"))
    urls = materialize(_aggregate_first_seen(urls))
    # Only filter the large tables (semi/anti joins), so a small micro-batch does not shuffle them.
    new_urls = materialize(urls.join(known.join(urls, "url", "semi"), "url", "anti"))
    snapshot = snapshot.partitioned().narrowed({"discovered": new_urls.select("url")})
    existing = discovered_urls(snapshot)
    updated = _aggregate_first_seen(
        existing.join(new_urls, "url", "semi").unionByName(new_urls)
    )
    unchanged = existing.join(new_urls, "url", "anti")
    return snapshot.publish({"discovered": unchanged.unionByName(updated)})


def fetch_log(snapshot: Snapshot) -> DataFrame:
    """Return all accepted fetches, with a SHA-256 ``digest`` instead of the content."""
    return snapshot.read("fetches", _FETCH_LOG_SCHEMA)


def find_unlogged_fetches(snapshot: Snapshot, batches: DataFrame) -> DataFrame:
    """Return the fetches in ``batches`` that are not yet in ``fetch_log``."""
    new_batches = unseen(
        batches, snapshot.read("logged_batches", "batch_id bigint"), "batch_id"
    )
    return materialize(
        payloads.accepted(payloads.check_batches(new_batches)).selectExpr(
            "url",
            "batch_id",
            "received_at",
            "version",
            "unhex(sha2(content, 256)) AS digest",
        )
    )


def build_fetch_log_appends(fetches: DataFrame) -> Tables:
    """Return the rows to append, by table, to record ``fetches`` in ``fetch_log``."""
    return {"fetches": fetches, "logged_batches": fetches.select("batch_id").distinct()}


def content_changes(snapshot: Snapshot) -> DataFrame:
    """Return the fetch and content change counts per ``url``, with the latest time of each."""
    return snapshot.read("changes", _CONTENT_CHANGES_SCHEMA).drop("version", "digest")


def track_content_changes(snapshot: Snapshot, batches: DataFrame) -> Snapshot:
    """Incrementally update ``content_changes`` for the URLs fetched in ``batches``.

    Each URL's row aggregates all its previous fetches. It is recomputed from the log only when a
    fetch arrives out of order.
    """
    new_fetches = find_unlogged_fetches(snapshot, batches)
    snapshot = snapshot.partitioned().narrowed({"changes": new_fetches.select("url")})
    stats = snapshot.read("changes", _CONTENT_CHANGES_SCHEMA)
    affected = stats.join(
        new_fetches.groupBy("url").agg(F.min("version").alias("earliest")), "url"
    )
    stale = affected.filter("earliest < version")
    log = fetch_log(snapshot)
    replayed_fetches = (
        log.limit(0) if stale.isEmpty() else lookup_join(log, stale, "url", "semi")
    )
    per_fetch_stats = new_fetches.unionByName(replayed_fetches).selectExpr(
        "url",
        "version",
        "digest",
        "1L AS fetches",
        "0L AS changes",
        "received_at AS last_fetched_at",
    )
    with_previous = with_running_aggregates(
        union_all(
            [per_fetch_stats, affected.filter("earliest > version").drop("earliest")]
        ),
        ["url"],
        ["version"],
        before=("max", "struct(version, digest)"),
    )
    digest_changed = "before IS NOT NULL AND before.digest IS DISTINCT FROM digest"
    updated_stats = with_previous.groupBy("url").agg(
        F.sum("fetches").alias("fetches"),
        F.expr(f"sum(changes) + count_if({digest_changed}) AS changes"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.expr(
            f"max(IF({digest_changed}, last_fetched_at, last_changed_at)) AS last_changed_at"
        ),
        F.max("version").alias("version"),
        F.max_by("digest", "version").alias("digest"),
    )
    changes = unseen(stats, new_fetches, "url").unionByName(updated_stats)
    return snapshot.publish(
        {"changes": changes}, append=build_fetch_log_appends(new_fetches)
    )


def _aggregate_first_seen(urls: DataFrame) -> DataFrame:
    return urls.groupBy("url").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.min_by("batch_id", event_version("first_seen_at", "batch_id")).alias(
            "batch_id"
        ),
        F.bool_and("only_linked").alias("only_linked"),
    )
