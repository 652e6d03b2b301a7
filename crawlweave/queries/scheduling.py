"""Queries for crawl scheduling."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crawlweave.jobs import side_tables
from crawlweave.jobs.maintenance import hand_out_frontier
from crawlweave.operators import scheduling
from crawlweave.queries.trial import EXPORT_TIME, create_sandbox_store
from crawlweave.sources.tables import DataFolder


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten uncrawled URLs per host, mark them queued, and return the fetch list."""
    return hand_out_frontier(
        create_sandbox_store(DataFolder(spark, data_dir))
    ).snapshot.read(side_tables.FETCH_LIST)


def recrawl_schedule(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Schedule stale URLs for recrawling, rate-limited to one request per second per host."""
    return scheduling.build_recrawl_schedule(DataFolder(spark, data_dir).state, now)


def host_crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crawl coverage, health and rank by host."""
    return scheduling.summarize_crawl_by_host(DataFolder(spark, data_dir).state)
