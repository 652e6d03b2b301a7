"""Test that index rows sorted per task stay bounded, even when pages are stored in few files."""

from pyspark.sql import functions as F

from crawlweave.sources import index_tables
from tests.datasets import Dataset
from tests.stores import assert_index_is_current, create_store


def test_index_rows_sorted_per_task_are_bounded(spark, tmp_path_factory, monkeypatch):
    monkeypatch.setattr(index_tables, "TASK_TEXT_BYTES", 1_000)
    monkeypatch.setattr(index_tables, "TASK_POSTINGS", 500)
    dataset = Dataset.write(
        tmp_path_factory.mktemp("crawl"),
        crawl_urls=[{"id": n, "url": f"page {n}"} for n in range(1000)],
        crawl_pages=[
            {"url_id": n, "content": "a b c d e f g h i j"} for n in range(1000)
        ],
    )

    def assert_rows_per_file_bounded(store):
        for table_name in (index_tables.POSTINGS, index_tables.PLACES):
            rows_per_file = (
                store.snapshot.read(table_name)
                .groupBy(F.input_file_name())
                .count()
                .collect()
            )
            assert max(row["count"] for row in rows_per_file) < 900

    store = create_store(
        spark, dataset, tmp_path_factory.mktemp("store")
    ).rebuild_index(places=True)
    assert_rows_per_file_bounded(store)
    for expect_rewrite in (False, True):
        state = store.state.replace(pages=store.state.pages.select("*"))
        store = store.publish(state, changed_pages=spark.range(500).toDF("url_id"))
        assert (index_tables.RETIRED not in store.snapshot.tables) == expect_rewrite
        assert_rows_per_file_bounded(store)
    assert_index_is_current(store)
