"""Sandbox stores that let queries run jobs without modifying the data directory."""

from datetime import datetime

from crawlweave.plans.lineage import new_scratch_path
from crawlweave.sources.store import Store
from crawlweave.sources.tables import DataFolder

# Default timestamps for the store export and the staged page load.
# They are fixed so that query results are reproducible.
EXPORT_TIME = datetime(2024, 3, 1)
LOAD_TIME = datetime(2024, 3, 3)


def create_sandbox_store(data_folder: DataFolder) -> Store:
    """Create a store initialized from the tables in ``data_folder``, without copying them."""
    return Store.attach(
        data_folder.spark,
        new_scratch_path(data_folder.spark, "store"),
        data_folder.store_locations(),
    )
