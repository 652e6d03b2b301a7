"""Helpers for overriding Spark configuration without modifying the caller's session."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def clone_session(spark: SparkSession, conf_overrides: dict[str, str]) -> SparkSession:
    """Create a session in the same application with the config of ``spark`` plus overrides."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for key, value in conf_overrides.items():
        session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return ``df`` bound to ``spark``, so downstream operations use that session's config."""
    if df.sparkSession is spark:
        return df
    view_name = f"crawlweave_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
