"""Denormalized views of the store: listings with ids resolved to URLs, and per-URL profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.plans.frames import union_all
from crawlweave.plans.skew import lookup_join
from crawlweave.schemas import CONTENT_FIELDS
from crawlweave.state import CrawlState


def with_urls(df: DataFrame, urls: DataFrame, **id_columns: str) -> DataFrame:
    """Resolve ids to URLs. Each keyword maps an output column name to a URL id column."""
    for url_col, id_col in id_columns.items():
        df = lookup_join(
            df, urls.selectExpr(f"id AS {id_col}", f"url AS {url_col}"), id_col
        )
    return df


def list_urls(state: CrawlState) -> DataFrame:
    """The URL table with ``canonical_url``, the address of the canonical."""
    canonical_ids = state.urls.select("id", "canonical_url_id")
    canonicals = with_urls(canonical_ids, state.urls, canonical_url="canonical_url_id")
    return state.urls.join(canonicals.select("id", "canonical_url"), "id", "left")


def list_links(state: CrawlState) -> DataFrame:
    """Return all links as ``source_url`` and ``destination_url``."""
    return _with_endpoint_urls(state.links, state.urls).select(
        "source_url", "destination_url"
    )


def list_redirects(state: CrawlState) -> DataFrame:
    """Return all redirects with their source and destination URLs."""
    return _with_endpoint_urls(state.redirects, state.urls).select(
        "source_url", "destination_url", "redirect_type", "created_at"
    )


def list_pages(state: CrawlState) -> DataFrame:
    """Return all pages with the ``url`` they are stored under."""
    pages = with_urls(state.pages, state.urls, url="url_id")
    return pages.select("url", *CONTENT_FIELDS, "created_at")


def list_rows(state: CrawlState) -> DataFrame:
    """Return all crawl rows as ``table_name``, ``url``, ``other_url`` and ``created_at``.

    Surrogate ids are omitted so that listings from different stores can be compared.
    """
    endpoint_cols = ("source_url AS url", "destination_url AS other_url")
    listings = {
        "urls": (list_urls, "url", "canonical_url AS other_url", "created_at"),
        "links": (list_links, *endpoint_cols),
        "redirects": (list_redirects, *endpoint_cols, "created_at"),
        "pages": (list_pages, "url", "created_at"),
    }
    return union_all(
        list_fn(state).selectExpr(f"'{name}' AS table_name", *columns)
        for name, (list_fn, *columns) in listings.items()
    )


def build_url_profiles(state: CrawlState, addresses: bool = False) -> DataFrame:
    """Enrich the URL table with link, redirect, page and rank data.

    Adds ``out_links``, ``in_links``, ``max_destination_id``, ``redirect_to_id``, ``redirect_type``,
    ``has_page``, ``title``, ``content`` and ``has_rank``. If ``addresses`` is true, also adds
    ``canonical_url`` and ``redirect_url``.
    """
    endpoints = state.links.selectExpr(
        "stack(2, source_url_id, destination_url_id, destination_url_id, NULL) AS (id, links_to)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("links_to").alias("out_links"),
        F.expr("count_if(links_to IS NULL) AS in_links"),
        F.max("links_to").alias("max_destination_id"),
    )
    urls = state.urls
    redirects = state.redirects.selectExpr(
        "source_url_id AS id", "destination_url_id AS redirect_to_id", "redirect_type"
    )
    if addresses:
        urls = list_urls(state)
        redirects = with_urls(redirects, state.urls, redirect_url="redirect_to_id")
    pages = state.pages.selectExpr(
        "url_id AS id", "true AS has_page", "title", "content"
    )
    return (
        urls.join(degrees, "id", "left")
        .join(redirects, "id", "left")
        .join(state.ranks.selectExpr("url_id AS id", "true AS has_rank"), "id", "left")
        .join(pages, "id", "left")
        .fillna({"out_links": 0, "in_links": 0, "has_page": False, "has_rank": False})
    )


def get_table_sizes(state: CrawlState) -> DataFrame:
    """Return ``row_count`` and ``max_url_id`` (the first column's maximum) per ``table_name``."""
    return union_all(
        table.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"max({table.columns[0]}) AS max_url_id",
        )
        for name, table in state.tables().items()
    )


def _with_endpoint_urls(pairs: DataFrame, urls: DataFrame) -> DataFrame:
    return with_urls(
        pairs, urls, source_url="source_url_id", destination_url="destination_url_id"
    )
