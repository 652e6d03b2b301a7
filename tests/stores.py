"""Test helpers for creating stores and verifying their contents."""

import pyarrow.parquet as pq

from crawlweave.sources.store import Store
from crawlweave.sources.tables import DataFolder
from tests.brute_force.backups import STRUCTS, check_integrity
from tests.brute_force.search import ReferenceIndex, build_search_index
from tests.brute_force.store import CONTENT_COLUMNS, ReferenceStore
from tests.comparison import assert_same_rows, mask_nondeterministic_values


def create_store(spark, dataset, path):
    """Create a store initialized from a dataset's tables."""
    return Store.attach(
        spark, str(path), DataFolder(spark, dataset.path).store_locations()
    )


def read_stored_rows(snapshot, table_name):
    """Read a published table directly from its Parquet files as a list of dicts."""
    folders = snapshot.tables[table_name]["folders"]
    paths = [
        folder if ":" in folder else f"{snapshot.path}/{folder}" for folder in folders
    ]
    return [
        row
        for path in paths
        for row in pq.read_table(path.removeprefix("file:")).to_pylist()
    ]


def read_stored_tables(store):
    return {f"crawl_{name}": read_stored_rows(store.snapshot, name) for name in STRUCTS}


def assert_store_matches(store, expected):
    """Assert that the store meets all constraints and matches a ``ReferenceStore``, ignoring IDs."""
    tables = read_stored_tables(store)
    assert [
        row for row in check_integrity(tables | {"backup_rows": []}) if row[-1]
    ] == []
    actual = ReferenceStore(tables)
    assert_same_rows(actual.listed_urls(), expected.listed_urls())
    assert_same_rows(actual.listed_links(), expected.listed_links())
    assert_same_rows(actual.listed_redirects(), expected.listed_redirects())
    columns = ("url", *CONTENT_COLUMNS, "created_at")
    assert_same_rows(
        *(
            mask_nondeterministic_values(s.listed_pages(), columns)
            for s in (actual, expected)
        )
    )
    assert_same_rows(
        *([(s.address(k), r) for k, r in s.ranks.items()] for s in (actual, expected))
    )
    assert store.state.highest_id() >= actual.last_id


def assert_index_is_current(store):
    """Assert that the store's index matches a full rebuild from its pages."""
    tables = read_stored_tables(store)
    assert_same_rows(store.index.postings.collect(), build_search_index(tables))
    assert_same_rows(
        store.index.term_statistics().collect(), ReferenceIndex.of(tables).dictionary()
    )
