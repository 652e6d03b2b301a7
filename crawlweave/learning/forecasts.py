"""Models that reduce crawl cost by predicting URL evictions and page changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.functions.addresses import extract_host
from crawlweave.learning.risk import PRIOR_EXAMPLES, RiskModel
from crawlweave.operators.ingest.previews import preview_page_writes
from crawlweave.operators.maintenance import last_reports
from crawlweave.plans.skew import lookup_join
from crawlweave.schemas import EVICTION_THRESHOLD
from crawlweave.state import CrawlState

_EVICTION_NUMERIC_FEATURES = {
    "failures": f"least(greatest(failed_tries, 0), {EVICTION_THRESHOLD})",
    "failing": "int(failed_tries > 0)",
    "never_crawled": "int(last_crawled_at IS NULL)",
    "failing_nearby": f"(host_failing - int(failed_tries > 0)) / (host_urls + {PRIOR_EXAMPLES})",
    "host_size": "ln(host_urls)",
}
_CHANGE_NUMERIC_FEATURES = {
    "length": "ln(1 + characters)",
    "path_depth": "ln(1 + regexp_count(url, '/'))",
    "has_query": "int(contains(url, '?'))",
    "was_refetched": "int((last_crawled_at > created_at) IS TRUE)",
}


def eviction_features(urls: DataFrame) -> DataFrame:
    """Compute URL-level and host-level health features for each ``url_id``."""
    urls = _with_host(urls)
    host_stats = urls.groupBy("host").agg(
        F.count("*").alias("host_urls"),
        F.expr("count_if(failed_tries > 0) AS host_failing"),
    )
    return lookup_join(urls, host_stats, "host").selectExpr(
        "url_id", "url", "host", *_alias_expressions(_EVICTION_NUMERIC_FEATURES)
    )


def eviction_examples(urls: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``eviction_features`` and an ``evicted`` label for each URL with a failure update."""
    labels = last_reports(updates).selectExpr(
        "url", "last_fatal_at IS NOT NULL AS evicted"
    )
    return eviction_features(urls).join(labels, "url")


def train_eviction_model(examples: DataFrame, path: str) -> RiskModel:
    """Train on ``eviction_examples`` and save a model that scores ``eviction_features``."""
    return RiskModel.train(
        examples, list(_EVICTION_NUMERIC_FEATURES), ["host"], "evicted", path
    )


def change_features(state: CrawlState) -> DataFrame:
    """Compute the ``host``, declared ``page_type`` and numeric features of each stored page."""
    urls = _with_host(state.urls).select("url_id", "url", "host", "last_crawled_at")
    page_type_sql = "coalesce(get_json_object(metadata, '$.type'), '') AS page_type"
    pages = state.pages.selectExpr(
        "url_id", "created_at", page_type_sql, "char_length(content) AS characters"
    )
    return pages.join(urls, "url_id").selectExpr(
        "url_id", "host", "page_type", *_alias_expressions(_CHANGE_NUMERIC_FEATURES)
    )


def change_examples(state: CrawlState, records: DataFrame) -> DataFrame:
    """Return ``change_features`` and a ``changed`` label for pages that ``records`` overwrite."""
    overwrites = preview_page_writes(state, records).filter("stored IS NOT NULL")
    labels = overwrites.selectExpr("url_id", "content != stored.content AS changed")
    return change_features(state).join(labels, "url_id")


def train_change_model(examples: DataFrame, path: str) -> RiskModel:
    """Train on ``change_examples`` and save a model that scores ``change_features``."""
    return RiskModel.train(
        examples, list(_CHANGE_NUMERIC_FEATURES), ["host", "page_type"], "changed", path
    )


def _with_host(urls: DataFrame) -> DataFrame:
    host = F.coalesce(extract_host("url"), F.lit(""))
    return urls.withColumnRenamed("id", "url_id").withColumn("host", host)


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
