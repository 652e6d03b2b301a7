"""Crawl scheduling and per-host crawl statistics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.functions.addresses import extract_host
from crawlweave.functions.times import timestamp
from crawlweave.plans.ordering import top_k_per_group, with_running_aggregates
from crawlweave.schemas import EVICTION_THRESHOLD
from crawlweave.state import CrawlState


def select_crawl_frontier(state: CrawlState, max_per_host: int = 10) -> DataFrame:
    """Select the top uncrawled URLs per host: most ``in_links``, then oldest, then lowest id."""
    in_links = state.links.groupBy(F.col("destination_url_id").alias("url_id")).agg(
        F.count("*").alias("in_links")
    )
    candidates = _filter_fetchable_urls(state.urls).filter("last_crawled_at IS NULL")
    candidates = candidates.join(in_links, "url_id", "left").fillna({"in_links": 0})
    order_by = [F.desc("in_links"), "created_at", "url_id"]
    return top_k_per_group(candidates, ["host"], order_by, max_per_host).select(
        "host", "position", "url_id", "url", "in_links"
    )


def mark_queued(urls: DataFrame, selected_urls: DataFrame) -> DataFrame:
    """Set ``queued`` on the URLs listed by ``url_id`` in ``selected_urls``."""
    return (
        urls.join(
            selected_urls.selectExpr("url_id AS id", "true AS chosen"), "id", "left"
        )
        .withColumn("queued", F.coalesce("chosen", "queued"))
        .drop("chosen")
    )


def build_recrawl_schedule(
    state: CrawlState, now: datetime, max_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Assign each stale URL a ``fetch_at`` from ``now``, rate limited to one per host per second.

    URLs are ordered by highest rank, then oldest crawl. Redirect sources are excluded.
    """
    stale_urls = (
        _filter_fetchable_urls(state.urls)
        .filter(F.col("last_crawled_at") < timestamp(now - max_age))
        .join(state.redirects.selectExpr("source_url_id AS url_id"), "url_id", "anti")
        .join(state.ranks, "url_id", "left")
        .select("url_id", "host", "rank", "last_crawled_at")
    )
    order_by = [F.desc_nulls_last("rank"), "last_crawled_at", "url_id"]
    host_queues = with_running_aggregates(
        stale_urls, ["host"], order_by, ahead=("sum", "1")
    )
    fetch_at = timestamp(now) + F.expr("ahead * INTERVAL 1 SECOND")
    return host_queues.select("url_id", "host", fetch_at.alias("fetch_at"))


def summarize_crawl_by_host(state: CrawlState) -> DataFrame:
    """Aggregate coverage, health and rank per host. URLs without a host are grouped under ''."""
    redirect_sources = state.redirects.selectExpr(
        "source_url_id AS url_id", "true AS moved"
    )
    return (
        state.urls.withColumnRenamed("id", "url_id")
        .join(state.pages.selectExpr("url_id", "true AS has_page"), "url_id", "left")
        .join(redirect_sources, "url_id", "left")
        .join(state.ranks, "url_id", "left")
        .groupBy(F.coalesce(extract_host("url"), F.lit("")).alias("host"))
        .agg(
            F.count("*").alias("urls"),
            F.count("last_crawled_at").alias("crawled"),
            F.count_if("queued").alias("queued"),
            F.expr("count_if(failed_tries > 0) AS failing"),
            F.count("has_page").alias("pages"),
            F.count("moved").alias("redirects"),
            F.expr("count_if(canonical_url_id != url_id) AS aliases"),
            F.expr("coalesce(sum(rank), 0D) AS rank_sum"),
            F.max("last_crawled_at").alias("last_crawled_at"),
        )
    )


def _filter_fetchable_urls(urls: DataFrame) -> DataFrame:
    """Return the URLs eligible for crawling, with their ``host``."""
    eligible = urls.filter(f"NOT queued AND failed_tries < {EVICTION_THRESHOLD}")
    with_host = eligible.withColumnRenamed("id", "url_id").withColumn(
        "host", extract_host("url")
    )
    return with_host.filter("host IS NOT NULL")
