"""The URL lookup table for a merge: each URL's id and the metadata aggregated from its records.

Any number of batches can be merged at once. Each record has a ``version``, and the lookup keeps the
highest version per URL for each kind of write. A record wins if its version matches, so
last-write-wins resolution is a join on a unique key, even for hot URLs.

In addition to a record's own fields, a merge requires ``received_at``, ``page_url``, the flags
``writes_page`` and ``writes_redirect`` marking candidates for each write, and ``batch_version``,
an upper bound on every ``version`` in the batch. ``payloads.accepted`` and
``staging.prepare_for_merge`` provide them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import materialize_measured

# Number of hash buckets for new URLs. Each is numbered independently, and their ids interleave.
ID_BUCKETS = 4096


@dataclass(frozen=True, eq=False)
class UrlLookup:
    """A lookup table with one row per URL referenced by the records being merged.

    Attributes:
        rows: ``url``, ``id`` and ``is_new``; the timestamps ``first_seen_at``, ``crawled_at`` (null
            if the URL is only linked to) and ``page_first_at``; and the latest version that fetched
            it (``fetch_version``), wrote its page (``page_version``), wrote its redirect
            (``redirect_version``) or cleared its redirect (``clear_version``).
        last_id: The highest id assigned, including those of new URLs.
    """

    rows: DataFrame
    last_id: int

    def ids_with(self, version_column: str, alias: str) -> DataFrame:
        """Return the ids with a non-null ``version_column``, in a column named ``alias``."""
        return self.rows.filter(f"{version_column} IS NOT NULL").selectExpr(
            f"id AS {alias}"
        )


def mentions(records: DataFrame) -> DataFrame:
    """Return one row per URL reference in ``records``, with its timestamps and write versions."""

    def select_mentions(url_column: str, *version_exprs: str) -> DataFrame:
        page_condition = f"writes_page AND page_url = {url_column}"
        return records.filter(f"{url_column} IS NOT NULL").selectExpr(
            f"{url_column} AS url",
            "received_at",
            "received_at AS crawled_at",
            f"IF({page_condition}, received_at, NULL) AS page_first_at",
            f"IF({page_condition}, version, NULL) AS page_version",
            *version_exprs,
        )

    return union_all(
        [
            select_mentions(
                "url",
                "version AS fetch_version",
                "IF(redirect_type IS NULL, batch_version, NULL) AS clear_version",
            ),
            select_mentions(
                "old_url", "IF(writes_redirect, version, NULL) AS redirect_version"
            ),
            select_mentions("canonical_url"),
            records.selectExpr("explode(links) AS url", "received_at"),
        ]
    )


def discover_urls(urls: DataFrame, records: DataFrame) -> DataFrame:
    """Return the distinct URLs referenced by ``records`` that are not yet in ``urls``."""
    url_array_expr = (
        "concat(array(url, old_url, canonical_url), coalesce(links, array()))"
    )
    referenced_urls = records.selectExpr(f"explode({url_array_expr}) AS url").filter(
        "url IS NOT NULL"
    )
    # An anti join would be pushed below the distinct, where a heavily linked URL is a hot key.
    joined = referenced_urls.distinct().join(urls.select("url", "id"), "url", "left")
    return joined.filter("id IS NULL").select("url")


def build_url_lookup(
    urls: DataFrame, last_id: int, url_mentions: DataFrame
) -> UrlLookup:
    """Aggregate ``mentions`` by URL and assign ids above ``last_id`` to URLs not yet in ``urls``.

    Each id is derived from the URL's hash bucket and its sorted position within it. This takes one
    pass, needs no coordination and is deterministic across retries and repartitioning. Ids are not
    contiguous.
    """
    max_columns = (
        "crawled_at",
        "fetch_version",
        "page_version",
        "redirect_version",
        "clear_version",
    )
    summary = url_mentions.groupBy("url").agg(
        F.min("received_at").alias("first_seen_at"),
        F.min("page_first_at").alias("page_first_at"),
        *(F.max(column).alias(column) for column in max_columns),
    )
    bucket_position = F.row_number().over(
        Window.partitionBy("lane", "is_new").orderBy("url")
    )
    urls_with_ids = (
        summary.join(urls.select("url", "id"), "url", "left")
        .selectExpr(
            "*", "id IS NULL AS is_new", f"pmod(xxhash64(url), {ID_BUCKETS}) AS lane"
        )
        .withColumn("place", bucket_position)
        .withColumn(
            "id",
            F.expr(
                f"coalesce(id, (place - 1L) * {ID_BUCKETS} + lane + 1 + {last_id}L)"
            ),
        )
        .drop("lane", "place")
    )
    rows, metrics = materialize_measured(urls_with_ids, highest=F.max("id"))
    return UrlLookup(rows, max(last_id, metrics["highest"] or 0))
