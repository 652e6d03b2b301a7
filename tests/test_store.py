"""Tests for opening stores and publishing snapshots."""

import pytest

from crawlweave.jobs.ingest import prepare_load
from crawlweave.operators.graph.resolution import register_views
from crawlweave.operators.ingest.merge import merge_records
from crawlweave.queries import links
from crawlweave.schemas import STORE_TABLES
from crawlweave.sources import snapshots
from crawlweave.sources.archive import read_archive, write_archive
from crawlweave.sources.snapshots import ConcurrentWriteError, Snapshot
from crawlweave.sources.store import Store
from crawlweave.sources.tables import DataFolder
from tests.brute_force.store import NOW, loaded
from tests.comparison import assert_same_rows, get_physical_plan
from tests.datasets import write_rows
from tests.stores import assert_store_matches, create_store, read_stored_tables


def values(rows):
    return [tuple(row.values()) for row in rows]


def test_new_store_has_empty_tables_with_declared_schemas(spark, tmp_path):
    store = Store.open(spark, tmp_path)
    for name, table in store.state.tables().items():
        assert dict(table.dtypes) == STORE_TABLES[name].columns
    assert not any(read_stored_tables(store).values())
    assert Store.open(spark, tmp_path).snapshot.version == store.snapshot.version


def test_data_round_trips_after_moving_store(spark, awkward, tmp_path):
    Store.open(spark, tmp_path / "old place").publish(
        DataFolder(spark, awkward.path).state
    )
    store = Store.open(spark, (tmp_path / "old place").rename(tmp_path / "new place"))
    for name, table in store.state.tables().items():
        assert_same_rows(table.collect(), values(awkward[f"crawl_{name}"]))
    assert store.state.last_id == 2**40


def test_failed_publish_leaves_store_unchanged(spark, awkward, tmp_path):
    store = create_store(spark, awkward, tmp_path)
    state = store.state
    failing_df = state.ranks.filter("raise_error('disk on fire') IS NULL")
    with pytest.raises(Exception, match="disk on fire"):
        store.publish(state.replace(links=state.links.limit(1), ranks=failing_df))
    assert Store.open(spark, tmp_path).snapshot.tables == store.snapshot.tables


def test_only_changed_tables_are_written(spark, awkward, tmp_path):
    store = create_store(spark, awkward, tmp_path)
    store.publish(store.state.replace(ranks=store.state.ranks.limit(1)))
    assert {entry.name for entry in tmp_path.iterdir()} == {"_versions", "ranks"}
    assert store.state.ranks.count() == len(awkward["crawl_ranks"])


def test_transaction_changes_are_not_visible_until_commit(spark, awkward, tmp_path):
    store = create_store(spark, awkward, tmp_path)
    transaction = store.begin()
    for name in ("ranks", "links"):
        truncated = {name: getattr(transaction.state, name).limit(0)}
        transaction = transaction.publish(transaction.state.replace(**truncated))
    assert Store.open(spark, tmp_path).snapshot.tables == store.snapshot.tables
    transaction.commit()
    latest = Store.open(spark, tmp_path)
    assert latest.snapshot.version == store.snapshot.version + 1
    assert latest.state.ranks.count() == latest.state.links.count() == 0


def test_concurrent_write_is_rejected(spark, tmp_path):
    base = Snapshot.latest(spark, tmp_path)
    base.publish(writer="first")
    with pytest.raises(ConcurrentWriteError):
        base.publish(writer="second")
    assert Snapshot.latest(spark, tmp_path).properties == {"writer": "first"}


def test_new_raises_if_store_exists(spark, awkward, tmp_path):
    create_store(spark, awkward, tmp_path)
    with pytest.raises(FileExistsError):
        Store.new(spark, tmp_path)


def test_appended_folders_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS_PER_TABLE", 3)
    snapshot = Snapshot.latest(spark, tmp_path)
    for i in range(5):
        snapshot = snapshot.publish(append={"log": spark.range(i, i + 1)})
    assert sorted(row.id for row in snapshot.read("log").collect()) == [0, 1, 2, 3, 4]
    assert len(snapshot.tables["log"]["folders"]) <= 3


def test_only_superseded_folders_count_as_unused(spark, tmp_path):
    first = Snapshot.latest(spark, tmp_path).publish(
        {"a": spark.range(1), "b": spark.range(1)}
    )
    second = first.publish({"a": spark.range(2)})
    second.draft().replace("b", spark.range(3))
    assert second.unused_folders() == [
        f"{first.path}/{first.tables['a']['folders'][0]}"
    ]


def test_merge_does_not_shuffle_bucketed_pages(spark, awkward, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = create_store(session, awkward, tmp_path / "o'clock store").bucket_pages(5)
    records, url_lookup = prepare_load(
        store.state, DataFolder(session, awkward.path).read("staged_pages"), NOW
    )
    merged = merge_records(store.state, records, url_lookup)
    plan_above_scan = get_physical_plan(merged.pages).split("Bucketed: true")[0]
    assert "LeftAnti" in plan_above_scan and "Exchange" not in plan_above_scan

    store.publish(merged)
    reopened = Store.open(session, store.snapshot.path)
    assert_store_matches(reopened, loaded(awkward))
    assert 5 <= len(reopened.state.pages.inputFiles()) <= 10
    assert session.catalog.listTables() == []


def test_archive_round_trips_batches(spark, awkward, tmp_path):
    batches_df = DataFolder(spark, awkward.path).read("crawl_batches")
    for predicate in ("batch_id < 0", "batch_id >= 0"):
        write_archive(batches_df.filter(predicate).repartition(3), str(tmp_path))
    assert_same_rows(
        read_archive(spark, str(tmp_path)).collect(), values(awkward["crawl_batches"])
    )


def test_folder_without_store_tables_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DataFolder(spark, tmp_path).store_locations()


def test_missing_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    for name in ("urls", "links", "pages", "ranks"):
        write_rows(tmp_path / f"crawl_{name}.parquet", f"crawl_{name}", [])
    with pytest.raises(FileNotFoundError, match="crawl_redirects"):
        links.resolved_links(spark, str(tmp_path))


def test_sql_can_join_views_to_tables(spark, awkward, tmp_path):
    session = spark.newSession()
    register_views(create_store(session, awkward, tmp_path).state)
    joined_df = session.sql(
        "SELECT url FROM resolved_links JOIN urls ON id = destination_url_id"
    )
    assert joined_df.count() == links.resolved_links(session, awkward.path).count() > 0
    assert len(session.catalog.listTables()) == 7
