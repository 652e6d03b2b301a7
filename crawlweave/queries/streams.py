"""Streaming queries that process all available input and return the resulting tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crawlweave.operators.listings import list_pages, with_urls
from crawlweave.plans.lineage import new_scratch_path
from crawlweave.queries.trial import create_sandbox_store
from crawlweave.sources.snapshots import Snapshot
from crawlweave.sources.store import Store
from crawlweave.sources.tables import DataFolder
from crawlweave.streaming import crawl_monitors, evictions, failure_monitors
from crawlweave.streaming.deliveries import MicroBatchHandler, process_available
from crawlweave.streaming.service import CrawlService, merge_delivery


def _run_monitor(stream: DataFrame, handler: MicroBatchHandler) -> Snapshot:
    return process_available(
        stream, new_scratch_path(stream.sparkSession, "monitor"), "feed", handler
    )


def _ingest(data: DataFolder, store: Store) -> Store:
    return Store(
        process_available(
            data.stream("crawl_batches"), store.snapshot.path, "batches", merge_delivery
        )
    )


def run_crawl_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service on all available batches and return the latest published ranks by URL."""
    data = DataFolder(spark, data_dir)
    state = (
        CrawlService(
            data.stream("crawl_batches"), create_sandbox_store(data).snapshot.path
        )
        .run()
        .state
    )
    return with_urls(state.ranks, state.urls, url="url_id").select("url", "rank")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawl batch stream into the store and return the final pages."""
    data = DataFolder(spark, data_dir)
    return list_pages(_ingest(data, create_sandbox_store(data)).state)


def stream_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the full-text index from the crawl batch stream; return the final term dictionary."""
    data = DataFolder(spark, data_dir)
    return _ingest(data, create_sandbox_store(data).rebuild_index()).index.terms


def stream_evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evict URLs as failure updates stream in and return the eviction log."""
    data = DataFolder(spark, data_dir)
    updates = data.stream("failure_updates")
    path = create_sandbox_store(data).snapshot.path
    return evictions.eviction_log(
        process_available(updates, path, "failures", evictions.evict_delivery)
    )


def stream_crawl_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly throughput and rejection counts for each crawler."""
    batches = DataFolder(spark, data_dir).stream("crawl_batches")
    return crawl_monitors.hourly_throughput(
        _run_monitor(batches, crawl_monitors.count_throughput)
    )


def stream_url_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs referenced in the crawl batch stream that are not in the store."""
    data = DataFolder(spark, data_dir)
    handler = partial(crawl_monitors.discover_addresses, known=data.read("crawl_urls"))
    return crawl_monitors.discovered_urls(
        _run_monitor(data.stream("crawl_batches"), handler)
    )


def stream_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each URL's content changes between fetches, for use in setting its recrawl rate."""
    batches = DataFolder(spark, data_dir).stream("crawl_batches")
    return crawl_monitors.content_changes(
        _run_monitor(batches, crawl_monitors.track_content_changes)
    )


def stream_host_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failure bursts per host to catch an outage before a whole site is evicted."""
    updates = DataFolder(spark, data_dir).stream("failure_updates")
    return failure_monitors.host_outages(
        _run_monitor(updates, failure_monitors.detect_outages)
    )


def stream_failure_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reported failure to the next successful fetch within six hours, if any."""
    data = DataFolder(spark, data_dir)
    events = failure_monitors.both_feeds(
        data.stream("failure_updates"), data.stream("crawl_batches")
    )
    return failure_monitors.failure_recoveries(
        _run_monitor(events, failure_monitors.match_recoveries)
    )
