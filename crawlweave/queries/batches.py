"""Queries over the JSON batches submitted by crawlers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.jobs import ingest, side_tables
from crawlweave.operators import listings
from crawlweave.operators.ingest import payloads
from crawlweave.plans.lineage import new_scratch_path
from crawlweave.queries.trial import create_sandbox_store
from crawlweave.sources.archive import write_archive
from crawlweave.sources.tables import DataFolder

_URL_FIELDS = (
    "failed_tries",
    "queued",
    "last_crawled_at",
    "created_at",
    "canonical_url",
)


def read_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all well-formed batches into typed records, without validation or deduplication."""
    records = payloads.read_records(DataFolder(spark, data_dir).read("crawl_batches"))
    return records.filter(f"position != {payloads.NO_RECORD}").select(
        "batch_id",
        "position",
        *payloads.TEXT_KEYS,
        "redirect_type",
        F.array_size("links").alias("link_count"),
        "metadata",
    )


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors that cause a batch to be rejected, by record position and rule."""
    batches = DataFolder(spark, data_dir).read("crawl_batches")
    return payloads.batch_faults(payloads.check_batches(batches))


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid batch's first record per URL, and whether it writes a page or redirect."""
    validated = payloads.check_batches(
        DataFolder(spark, data_dir).read("crawl_batches")
    )
    return payloads.accepted(validated).select(
        "batch_id",
        "url",
        "position",
        "received_at",
        "page_url",
        "dropped",
        "writes_page",
        "writes_redirect",
    )


def ingest_crawl_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch into the store atomically, then list all URLs."""
    data = DataFolder(spark, data_dir)
    store = ingest.ingest_batches(
        create_sandbox_store(data), data.read("crawl_batches")
    )
    return listings.build_url_profiles(store.state, addresses=True).select(
        "url",
        "id",
        *_URL_FIELDS,
        "redirect_url",
        "redirect_type",
        "title",
        "content",
        "out_links",
        "in_links",
    )


def bootstrap_store_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the batches as JSON, bootstrap a new store from the archive, and list its rows."""
    archive_path = new_scratch_path(spark, "archive")
    write_archive(DataFolder(spark, data_dir).read("crawl_batches"), archive_path)
    store = ingest.bootstrap_store(
        spark, archive_path, new_scratch_path(spark, "store")
    )
    return listings.list_rows(store.state)


def replay_crawl_and_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay batches and failure updates chronologically, then list URLs with eviction counts."""
    data = DataFolder(spark, data_dir)
    store = ingest.replay_feeds(
        create_sandbox_store(data),
        data.read("crawl_batches"),
        data.read("failure_updates"),
    )
    profiles = listings.build_url_profiles(store.state, addresses=True).select(
        "url",
        *_URL_FIELDS,
        "redirect_url",
        "out_links",
        "in_links",
        "has_page",
        "has_rank",
    )
    evictions = store.snapshot.read(side_tables.EVICTION_COUNTS)
    return profiles.join(evictions, "url", "left").fillna({"evictions": 0})
