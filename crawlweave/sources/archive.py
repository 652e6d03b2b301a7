"""Crawl batch archives in JSON Lines format, one batch per line."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.schemas import CRAWL_BATCHES

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "lineSep": "\n"}


def write_archive(batches: DataFrame, path: str) -> None:
    """Append batches to an archive, storing payloads as strings to preserve malformed ones."""
    batches.write.options(**_JSON_OPTIONS).mode("append").json(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived batches, failing on a corrupt line rather than silently dropping a batch."""
    return (
        spark.read.schema(CRAWL_BATCHES)
        .options(**_JSON_OPTIONS, mode="FAILFAST")
        .json(path)
    )
