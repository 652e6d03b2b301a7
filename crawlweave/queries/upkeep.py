"""Maintenance queries that open, clean up, audit and restore a store."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.jobs import maintenance, side_tables
from crawlweave.operators import integrity, listings
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import new_scratch_path
from crawlweave.queries.trial import create_sandbox_store
from crawlweave.sources.store import Store
from crawlweave.sources.tables import DataFolder


def _list_remaining_urls(store: Store) -> DataFrame:
    return listings.build_url_profiles(store.state).select(
        "id",
        "failed_tries",
        "canonical_url_id",
        "redirect_to_id",
        "out_links",
        "in_links",
        "has_page",
        "has_rank",
    )


def open_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a store in an empty directory, publish the tables to it and reopen it.

    Returns the size of each table at the 'new' and 'reopened' stages.
    """
    path = new_scratch_path(spark, "store")
    new_store = Store.open(spark, path)
    new_store.publish(DataFolder(spark, data_dir).state)
    stores_by_stage = {"new": new_store, "reopened": Store.open(spark, path)}
    return union_all(
        listings.get_table_sizes(store.state).selectExpr(f"'{stage}' AS stage", "*")
        for stage, store in stores_by_stage.items()
    )


def evict_failed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply failure updates, evict URLs that reach the threshold and list the remaining URLs."""
    data = DataFolder(spark, data_dir)
    return _list_remaining_urls(
        maintenance.evict(create_sandbox_store(data), data.read("failure_updates"))
    )


def delete_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply operators' URL deletion requests and list the remaining URLs."""
    data = DataFolder(spark, data_dir)
    return _list_remaining_urls(
        maintenance.delete(create_sandbox_store(data), data.requested("delete"))
    )


def rekey_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ID changes that violate no constraints and list every URL with its rekey status."""
    data = DataFolder(spark, data_dir)
    store = maintenance.rekey(create_sandbox_store(data), data.read("id_changes"))
    applied = store.snapshot.read(side_tables.APPLIED_ID_CHANGES)
    rejected = store.snapshot.read(side_tables.REJECTED_ID_CHANGES)
    statuses = applied.selectExpr("new_id AS id", "status").union(
        rejected["id", "status"].distinct()
    )
    return (
        listings.build_url_profiles(store.state)
        .join(statuses, "id", "left")
        .fillna({"status": "untouched"})
        .select(
            "url",
            "id",
            "status",
            "out_links",
            "in_links",
            "max_destination_id",
            "has_page",
            "has_rank",
        )
    )


def prune_unreferenced_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreferenced URLs that were never fetched and return the deleted URLs."""
    store = maintenance.prune(create_sandbox_store(DataFolder(spark, data_dir)))
    return store.snapshot.read(side_tables.PRUNED_URLS)


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint in the 'live' store and in the 'backup'."""
    data = DataFolder(spark, data_dir)
    states = {
        "live": data.state,
        "backup": integrity.extract_backup_state(data.read("backup_rows")),
    }
    return union_all(
        integrity.check_integrity(state).selectExpr(f"'{name}' AS store", "*")
        for name, state in states.items()
    )


def restore_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the corrupt backup into a new, consistent store and return each row's outcome."""
    backup = DataFolder(spark, data_dir).read("backup_rows")
    store = maintenance.restore(spark, backup, new_scratch_path(spark, "store"))
    return store.snapshot.read(side_tables.RESTORE_OUTCOMES)
