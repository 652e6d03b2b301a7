"""Dry-run previews of the changes a batch would make."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.ingest.staging import dedup_by_page_url
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import materialize
from crawlweave.plans.skew import lookup_join
from crawlweave.schemas import CONTENT_FIELDS, TEXT_FIELDS
from crawlweave.state import CrawlState


def preview_link_changes(state: CrawlState, records: DataFrame) -> DataFrame:
    """Return the URL pairs that would be 'added' or 'removed'. Expects one record per URL."""
    fetched = materialize(
        records.select("url", "links").join(
            state.urls.select("url", "id"), "url", "left"
        )
    )
    batch_links = fetched.selectExpr(
        "url AS source_url",
        "explode(array_distinct(links)) AS destination_url",
        "true AS found",
    )
    sources = fetched.selectExpr("id AS source_url_id", "url AS source_url")
    destinations = state.urls.selectExpr(
        "id AS destination_url_id", "url AS destination_url"
    )
    stored_links = lookup_join(
        lookup_join(state.links, sources, "source_url_id"),
        destinations,
        "destination_url_id",
    )
    key_cols = ["source_url", "destination_url"]
    return (
        union_all([batch_links, stored_links.selectExpr(*key_cols, "true AS stored")])
        .groupBy(*key_cols)
        .agg(F.max("found").alias("found"), F.max("stored").alias("stored"))
        .filter("found IS NULL OR stored IS NULL")
        .selectExpr(*key_cols, "IF(found, 'added', 'removed') AS change")
    )


def preview_page_writes(state: CrawlState, records: DataFrame) -> DataFrame:
    """Return the record to write per page, with any existing content in the ``stored`` struct."""
    writes = dedup_by_page_url(records).select(
        "seq", "url", "page_url", *CONTENT_FIELDS
    )
    url_ids = state.urls.selectExpr("url AS page_url", "id AS url_id")
    writes = materialize(writes.join(url_ids, "page_url", "left"))
    matched_pages = state.pages.join(writes.select("url_id", "page_url"), "url_id")
    stored = matched_pages.selectExpr(
        "page_url", f"struct({', '.join(CONTENT_FIELDS)}) AS stored"
    )
    return writes.join(stored, "page_url", "left")


def preview_page_changes(state: CrawlState, records: DataFrame) -> DataFrame:
    """Classify each page write as 'new', 'text' (text changed), 'other' (only other fields
    changed) or 'same', and flag writes that come from an alias URL."""

    def build_change_predicate(fields: tuple[str, ...]) -> str:
        return " OR ".join(f"{name} IS DISTINCT FROM stored.{name}" for name in fields)

    change_sql = f"""
        CASE WHEN stored IS NULL THEN 'new'
             WHEN {build_change_predicate(TEXT_FIELDS)} THEN 'text'
             WHEN {build_change_predicate(CONTENT_FIELDS)} THEN 'other'
             ELSE 'same' END"""
    return preview_page_writes(state, records).selectExpr(
        "page_url AS url",
        "seq",
        f"{change_sql} AS change",
        "url != page_url AS by_alias",
    )
