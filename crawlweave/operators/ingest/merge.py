"""Merge validated records into the URL, redirect, link and page tables.

The result is equivalent to applying the batches sequentially in ``version`` order, but any number
of batches is processed in a single pass. Each table is derived independently from the records and
their ``UrlLookup``.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.ingest import staging
from crawlweave.operators.ingest.addresses import UrlLookup, build_url_lookup, mentions
from crawlweave.plans.sieve import without
from crawlweave.plans.skew import lookup_join
from crawlweave.schemas import CONTENT_FIELDS
from crawlweave.state import CrawlState

_MAX_REPORTED_ERRORS = 10


class InvalidBatchError(ValueError):
    """Raised when a batch that must be merged atomically contains an invalid record."""


def build_lookup_for_records(state: CrawlState, records: DataFrame) -> UrlLookup:
    return build_url_lookup(state.urls, state.highest_id(), mentions(records))


def merge_records(
    state: CrawlState, records: DataFrame, lookup: UrlLookup
) -> CrawlState:
    """Return the state with all records merged in. Ranks are unchanged."""
    return state.replace(
        urls=upsert_urls(state.urls, records, lookup),
        redirects=merge_redirects(state.redirects, records, lookup),
        links=replace_outlinks(state.links, records, lookup),
        pages=upsert_pages(state.pages, records, lookup),
        last_id=lookup.last_id,
    )


def ingest_batch(state: CrawlState, batch: DataFrame, now: datetime) -> CrawlState:
    """Merge one typed batch atomically, raising if ``prepare_validated_records`` rejects it."""
    records = prepare_validated_records(batch, now)
    return merge_records(state, records, build_lookup_for_records(state, records))


def prepare_validated_records(batch: DataFrame, now: datetime) -> DataFrame:
    """Validate and deduplicate a typed batch, and prepare its records for merging.

    Raises:
        InvalidBatchError: If ``staging.validate_batch`` reports an error.
    """
    errors = (
        staging.validate_batch(batch).orderBy("seq", "rule").take(_MAX_REPORTED_ERRORS)
    )
    if errors:
        summary = ", ".join(f"{error.rule} at seq {error.seq}" for error in errors)
        raise InvalidBatchError(
            f"The batch was not merged. Its first faults: {summary}."
        )
    return staging.prepare_for_merge(staging.dedup_batch(batch), now)


def register_urls(urls: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Insert new URLs with default values. Existing rows are unchanged."""
    new_urls = lookup.rows.filter("is_new").selectExpr(
        "id",
        "url",
        "0S AS failed_tries",
        "false AS queued",
        "first_seen_at AS created_at",
    )
    return urls.unionByName(new_urls, allowMissingColumns=True)


def upsert_fetched_urls(urls: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Upsert only the URLs that have their own record, marking them as crawled."""
    fetched = UrlLookup(lookup.rows.filter("fetch_version IS NOT NULL"), lookup.last_id)
    return mark_crawled(register_urls(urls, fetched), fetched)


def mark_crawled(urls: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Mark URLs as crawled, dequeue them and reset their failure counts.

    A record's old and canonical URLs also count as crawled.
    """
    crawl_times = lookup.rows.filter("crawled_at IS NOT NULL")
    return (
        urls.join(crawl_times.select("id", "crawled_at"), "id", "left")
        .withColumns(
            {
                "failed_tries": F.expr("IF(crawled_at IS NULL, failed_tries, 0S)"),
                "queued": F.expr("crawled_at IS NULL AND queued"),
                "last_crawled_at": F.coalesce("crawled_at", "last_crawled_at"),
            }
        )
        .drop("crawled_at")
    )


def update_canonicals(
    urls: DataFrame, records: DataFrame, lookup: UrlLookup
) -> DataFrame:
    """Overwrite each fetched URL's canonical with that of its latest record, even if null."""
    latest_fetches = _select_latest_records(records, lookup, "url", "fetch_version")
    canonicals = _with_target_id(
        latest_fetches.selectExpr("id", "received_at", "canonical_url AS target"),
        lookup,
    )
    updates = lookup.ids_with("fetch_version", "id").join(canonicals, "id", "left")
    return (
        urls.join(
            updates.selectExpr("id", "target_id", "true AS fetched"), "id", "left"
        )
        .withColumn(
            "canonical_url_id", F.expr("IF(fetched, target_id, canonical_url_id)")
        )
        .drop("target_id", "fetched")
    )


def upsert_urls(urls: DataFrame, records: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Insert new URLs, then update crawl status and canonical references."""
    return update_canonicals(
        mark_crawled(register_urls(urls, lookup), lookup), records, lookup
    )


def clear_redirects(redirects: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Delete redirects whose source URL was fetched directly."""
    return redirects.join(
        lookup.ids_with("clear_version", "source_url_id"), "source_url_id", "anti"
    )


def redirect_writes(records: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Return the records' redirects with their source ``id`` and a ``standing`` flag.

    The flag is false if the source is fetched directly in the same or a later batch, or is
    evicted later.
    """
    writes = records.filter("writes_redirect").selectExpr(
        "old_url AS url", "url AS target", "redirect_type", "received_at", "version"
    )
    sources = lookup.rows.filter("redirect_version IS NOT NULL").select(
        "url", "id", "first_seen_at", "redirect_version", "clear_version"
    )
    is_active = F.expr(
        "(clear_version >= version) IS NOT TRUE AND first_seen_at <= received_at"
    )
    return (
        lookup_join(writes, sources, "url")
        .withColumn("standing", is_active)
        .drop("first_seen_at")
    )


def upsert_redirects(
    redirects: DataFrame, writes: DataFrame, lookup: UrlLookup
) -> DataFrame:
    """Upsert the latest ``redirect_writes`` row per source, preserving existing ``created_at``."""
    first_writes = writes.groupBy("id").agg(F.min("received_at").alias("written_at"))
    latest = _with_target_id(writes.filter("version = redirect_version"), lookup).join(
        first_writes, "id"
    )
    updates = latest.selectExpr(
        "id AS source_url_id",
        "target_id AS destination_url_id",
        "redirect_type",
        "written_at",
    )
    updated_ids = lookup.ids_with("redirect_version", "source_url_id")
    unchanged = redirects.join(updated_ids, "source_url_id", "anti")
    return unchanged.unionByName(_with_created_at(updates, redirects, "source_url_id"))


def merge_redirects(
    redirects: DataFrame, records: DataFrame, lookup: UrlLookup
) -> DataFrame:
    """Merge records into the redirect table. A redirect recreated after deletion counts as new."""
    active_writes = redirect_writes(records, lookup).filter("standing")
    return upsert_redirects(clear_redirects(redirects, lookup), active_writes, lookup)


def extract_links(records: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Return the distinct links in each URL's latest record as id pairs, including self-links."""
    outlinks = _select_latest_records(
        records, lookup, "url", "fetch_version"
    ).selectExpr("id", "received_at", "explode(array_distinct(links)) AS target")
    return _with_target_id(outlinks, lookup).selectExpr(
        "id AS source_url_id", "target_id AS destination_url_id"
    )


def replace_outlinks(
    links: DataFrame, records: DataFrame, lookup: UrlLookup
) -> DataFrame:
    """Replace all outlinks of each fetched URL. A record without links clears them."""
    unchanged = without(
        links, lookup.ids_with("fetch_version", "source_url_id"), "source_url_id"
    )
    return unchanged.unionByName(extract_links(records, lookup))


def get_canonical_pages(records: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Return the latest content per ``url_id``, with its first write time as ``written_at``."""
    latest = _select_latest_records(
        records.filter("writes_page"), lookup, "page_url", "page_version"
    )
    return latest.selectExpr(
        "id AS url_id", *CONTENT_FIELDS, "page_first_at AS written_at"
    )


def upsert_pages(pages: DataFrame, records: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Upsert pages, overwriting all content (even with nulls) but preserving ``created_at``."""
    unchanged = without(pages, lookup.ids_with("page_version", "url_id"), "url_id")
    return unchanged.unionByName(
        _with_created_at(get_canonical_pages(records, lookup), pages, "url_id")
    )


def _select_latest_records(
    records: DataFrame, lookup: UrlLookup, url_col: str, version_col: str
) -> DataFrame:
    """Select the records matching the lookup's ``version_col`` per URL, and add the URL ``id``."""
    latest_versions = lookup.rows.selectExpr(
        f"url AS {url_col}", f"{version_col} AS version", "id", "page_first_at"
    )
    return records.join(latest_versions, [url_col, "version"])


def _with_target_id(df: DataFrame, lookup: UrlLookup) -> DataFrame:
    """Resolve the URL in ``target`` to a ``target_id``.

    A row is dropped if its target was evicted after the row's ``received_at``. This occurs during
    replay, where an evicted URL's ``first_seen_at`` is its first mention after the eviction.
    """
    targets = lookup.rows.selectExpr(
        "url AS target", "id AS target_id", "first_seen_at"
    )
    return lookup_join(df, targets, "target").filter("first_seen_at <= received_at")


def _with_created_at(
    updates: DataFrame, existing: DataFrame, join_key: str
) -> DataFrame:
    """Add ``created_at`` from ``existing``, falling back to ``written_at`` for new rows."""
    joined = updates.join(
        existing.select(join_key, "created_at"), join_key, "left"
    ).withColumn("created_at", F.coalesce("created_at", "written_at"))
    return joined.drop("written_at")
