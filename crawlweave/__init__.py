"""Crawlweave: crawl ingest, link analysis and full-text search on Apache Spark."""

from crawlweave.session import build_session, configure
from crawlweave.state import CrawlState

__all__ = ["CrawlState", "build_session", "configure"]
