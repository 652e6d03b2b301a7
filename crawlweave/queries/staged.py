"""Queries over the staged pages (one very large typed batch): the full load and each load step."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crawlweave.jobs.ingest import bulk_load, load_strict, prepare_load
from crawlweave.operators import listings
from crawlweave.operators.ingest import addresses, merge, previews, staging
from crawlweave.queries.trial import LOAD_TIME, create_sandbox_store
from crawlweave.schemas import CONTENT_FIELDS
from crawlweave.sources.tables import DataFolder
from crawlweave.state import CrawlState

_STATUS_COLUMNS = ("failed_tries", "queued", "last_crawled_at", "created_at")


class _SandboxMerge:
    """Valid staged records, prepared for merging into individual tables of a sandbox store."""

    def __init__(self, spark: SparkSession, data_dir: str, now: datetime):
        data = DataFolder(spark, data_dir)
        self._store = create_sandbox_store(data)
        self.state = self._store.state
        self.records, self.book = prepare_load(
            self.state, data.read("staged_pages"), now
        )
        self.registered_urls = merge.register_urls(self.state.urls, self.book)

    def publish(self, **tables: DataFrame) -> CrawlState:
        """Publish ``tables`` along with the newly registered URLs and return the stored state."""
        changes = {"urls": self.registered_urls, "last_id": self.book.last_id} | tables
        return self._store.publish(self.state.replace(**changes)).state


def _read_valid_records(data: DataFolder) -> DataFrame:
    return staging.select_valid_records(data.read("staged_pages"))


def bulk_load_with_quarantine(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Load the batch, quarantining invalid records, and return the outcome of every record.

    Merged records also include their URL's outlink count and creation time in the updated store.
    """
    data = DataFolder(spark, data_dir)
    result = bulk_load(create_sandbox_store(data), data.read("staged_pages"), now)
    url_profiles = listings.build_url_profiles(result.store.state).selectExpr(
        "url", "out_links AS stored_links", "created_at AS url_created_at"
    )
    is_merged = "outcome IN ('merged', 'page_taken')"
    merged = result.outcomes.filter(is_merged).join(url_profiles, "url")
    unmerged = result.outcomes.filter(f"NOT {is_merged}")
    return merged.unionByName(unmerged, allowMissingColumns=True).drop("url")


def ingest_batch(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Merge valid records atomically and list all URL, link, redirect and page rows."""
    data = DataFolder(spark, data_dir)
    valid = (
        staging.with_validation_error(data.read("staged_pages"))
        .filter("rule IS NULL")
        .drop("rule")
    )
    return listings.list_rows(load_strict(create_sandbox_store(data), valid, now).state)


def dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the batch before validation, keeping the first record for each URL."""
    records = staging.dedup_batch(DataFolder(spark, data_dir).read("staged_pages"))
    return records.selectExpr("* EXCEPT (links)", "array_size(links) AS link_count")


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors that would abort a strict (all-or-nothing) load."""
    return staging.validate_batch(DataFolder(spark, data_dir).read("staged_pages"))


def discover_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's URLs that are not in the store, without registering them."""
    data = DataFolder(spark, data_dir)
    return addresses.discover_urls(data.state.urls, _read_valid_records(data))


def register_new_urls(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Assign an ID to each new URL in the batch and return the inserted rows."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    new_urls = sandbox.publish().urls.join(
        sandbox.book.rows.filter("is_new"), "id", "semi"
    )
    return new_urls.select("url", "id", "failed_tries", "queued", "created_at")


def upsert_fetched_urls(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert only the fetched URLs and return every URL's crawl status."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    return merge.upsert_fetched_urls(sandbox.state.urls, sandbox.book).select(
        "url", *_STATUS_COLUMNS
    )


def mark_crawled(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Mark fetched, old and canonical URLs as crawled and return every URL's crawl status."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    return merge.mark_crawled(sandbox.registered_urls, sandbox.book).select(
        "url", *_STATUS_COLUMNS
    )


def update_canonicals(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Set or clear each fetched URL's canonical and return every URL with its canonical URL."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    urls = merge.update_canonicals(
        sandbox.registered_urls, sandbox.records, sandbox.book
    )
    return listings.list_urls(sandbox.publish(urls=urls)).select("url", "canonical_url")


def upsert_urls(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the batch into the URL table: new URLs, crawl status and canonical references."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    state = sandbox.publish(
        urls=merge.upsert_urls(sandbox.state.urls, sandbox.records, sandbox.book)
    )
    return listings.list_urls(state).select(
        "url", "id", *_STATUS_COLUMNS, "canonical_url"
    )


def upsert_redirects(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the batch's redirects and return the table before stale redirects are deleted."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    updates = merge.redirect_writes(sandbox.records, sandbox.book)
    redirects = merge.upsert_redirects(sandbox.state.redirects, updates, sandbox.book)
    return listings.list_redirects(sandbox.publish(redirects=redirects))


def clear_redirects(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Return the stored redirects, excluding those whose source URL was fetched directly."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    return merge.clear_redirects(sandbox.state.redirects, sandbox.book)


def merge_redirects(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Merge the batch into the redirect table, applying inserts, updates and deletes."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    redirects = merge.merge_redirects(
        sandbox.state.redirects, sandbox.records, sandbox.book
    )
    return listings.list_redirects(sandbox.publish(redirects=redirects))


def extract_links(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Return the distinct links in the batch, including self-links."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    links = merge.extract_links(sandbox.records, sandbox.book)
    return listings.list_links(
        sandbox.state.replace(urls=sandbox.registered_urls, links=links)
    )


def replace_outlinks(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Merge the batch into the link table, replacing all outlinks of each fetched URL."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    links = merge.replace_outlinks(sandbox.state.links, sandbox.records, sandbox.book)
    return listings.list_links(sandbox.publish(links=links))


def canonical_pages(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Return the content to write: one row per canonical URL, falling back to the fetched URL."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    pages = merge.get_canonical_pages(sandbox.records, sandbox.book)
    return listings.with_urls(pages, sandbox.book.rows, url="url_id").select(
        "url", *CONTENT_FIELDS
    )


def upsert_pages(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the batch into the page table, storing content under the canonical URL."""
    sandbox = _SandboxMerge(spark, data_dir, now)
    pages = merge.upsert_pages(sandbox.state.pages, sandbox.records, sandbox.book)
    return listings.list_pages(sandbox.publish(pages=pages))


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link graph's change feed: the links that the batch would add or remove."""
    data = DataFolder(spark, data_dir)
    return previews.preview_link_changes(data.state, _read_valid_records(data))


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which pages the load would insert, update or leave unchanged."""
    data = DataFolder(spark, data_dir)
    return previews.preview_page_changes(data.state, _read_valid_records(data))
