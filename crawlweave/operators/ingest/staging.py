"""Validate and deduplicate a typed batch of any size, whose records each have a unique ``seq``.

Deduplication keeps the lowest ``seq``. Keys can be heavily skewed (a third of a batch may share one
URL), so rows are reduced within each task first instead of using a window over the whole group.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.functions.times import timestamp
from crawlweave.operators.ingest import rules
from crawlweave.plans.lineage import materialize
from crawlweave.plans.ordering import top_k_per_group


def dedup_batch(batch: DataFrame) -> DataFrame:
    """Keep the first record per URL. Duplicates are dropped along with their links and old_url."""
    return top_k_per_group(batch, ["url"], ["seq"], 1).drop("position")


def with_validation_error(batch: DataFrame) -> DataFrame:
    """Add a ``rule`` column with the first violated rule, or null for valid records."""
    return batch.withColumn("rule", rules.first_violated_rule())


def select_valid_records(batch: DataFrame) -> DataFrame:
    """Filter out invalid records, then keep the first record per URL."""
    return dedup_batch(batch.filter(rules.first_violated_rule().isNull()))


def dedup_by_page_url(records: DataFrame) -> DataFrame:
    """Keep the first record per ``page_url``, the URL that its content is stored under."""
    keyed_records = records.withColumn("page_url", F.expr(rules.PAGE_URL))
    return top_k_per_group(keyed_records, ["page_url"], ["seq"], 1).drop("position")


def validate_batch(batch: DataFrame) -> DataFrame:
    """Return the ``seq`` and ``rule`` of every violation that prevents an atomic batch merge.

    Only the first record per URL is validated, and only the first record per page is required to
    have content.
    """
    violation_cols = {
        "address_faults": rules.violated_rules(rules.URL_RULES),
        "page_faults": rules.violated_rules(rules.PAGE_RULES),
    }
    deduped = dedup_batch(batch.withColumns(violation_cols))
    return deduped.selectExpr("seq", "explode(address_faults) AS rule").union(
        dedup_by_page_url(deduped).selectExpr("seq", "explode(page_faults) AS rule")
    )


def prepare_for_merge(records: DataFrame, now: datetime) -> DataFrame:
    """Add merge metadata to valid records (one per URL), using ``now`` as ``received_at``.

    The merge keeps the highest ``version``, so versions decrease as ``seq`` increases.
    """
    return materialize(
        records.withColumn("received_at", timestamp(now)).selectExpr(
            "*",
            "-CAST(seq AS DECIMAL(20, 0)) AS version",
            f"{2**63}BD AS batch_version",
            f"{rules.PAGE_URL} AS page_url",
            "true AS writes_page",
            f"{rules.REDIRECTED_URL} IS NOT NULL AS writes_redirect",
        )
    )
