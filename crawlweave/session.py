"""Spark session configuration tuned for the crawlweave jobs."""

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that the default thresholds detect skew too late.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # URLs share long prefixes and sort slowly, so use a shuffled hash join when partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Text and URLs take about a third less space than with the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_SETTINGS`` to a session without overriding explicitly set values."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("crawlweave").config(
        map=defaults | (settings or {})
    )
    return configure(builder.getOrCreate())
