"""Streaming tests with late and duplicate rows across multiple micro-batches and a restart."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crawlweave.sources.index_tables import POSTINGS, TERMS
from crawlweave.sources.snapshots import Snapshot
from crawlweave.sources.store import Store
from crawlweave.sources.tables import SCHEMAS, DataFolder, read_parquet_stream
from crawlweave.streaming import crawl_monitors, evictions, failure_monitors, service
from crawlweave.streaming.deliveries import process_available
from tests.brute_force import monitors
from tests.brute_force.ranks import pagerank
from tests.brute_force.store import ReferenceStore
from tests.comparison import assert_same_rows
from tests.datasets import write_rows
from tests.stores import (
    assert_store_matches,
    assert_index_is_current,
    create_store,
    read_stored_tables,
)

NUM_FILES = 3


class FileStreamFeed:
    """A file source that streams a table as ``NUM_FILES`` files, one per micro-batch."""

    def __init__(self, spark, dataset, table, parent_dir):
        self.rows = dataset[table]
        self.table = table
        self.path = parent_dir / table
        self.path.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.path), SCHEMAS[table], files_per_delivery=1
        )

    def arrive(self, *file_indices):
        for index in file_indices:
            staging_path = self.path / f"_{index}.parquet"
            write_rows(staging_path, self.table, self.rows[index::NUM_FILES])
            staging_path.rename(self.path / f"{index}.parquet")


@pytest.fixture
def batches(spark, awkward, tmp_path):
    return FileStreamFeed(spark, awkward, "crawl_batches", tmp_path)


@pytest.fixture
def updates(spark, awkward, tmp_path):
    return FileStreamFeed(spark, awkward, "failure_updates", tmp_path)


def run_with_crash_and_restart(handler, path, *feeds, stream=None):
    """Run a stream that crashes right after publishing its first micro-batch, then restart it."""

    def process_then_crash(snapshot, batch_df):
        handler(snapshot, batch_df)
        raise RuntimeError("stopped before the delivery was acknowledged")

    stream = feeds[0].stream if stream is None else stream
    for feed in feeds:
        feed.arrive(0)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        process_available(stream, str(path), "test", process_then_crash)
    for feed in feeds:
        feed.arrive(*range(1, NUM_FILES))
    return process_available(stream, str(path), "test", handler)


def test_ingest_keeps_tables_ids_and_index_consistent(
    spark, awkward, batches, tmp_path
):
    create_store(spark, awkward, tmp_path / "store").rebuild_index()
    assigned_ids = {}

    def merge_and_check_ids(snapshot, batch_df):
        merged = service.merge_delivery(snapshot, batch_df)
        for url, url_id in ReferenceStore(read_stored_tables(merged)).ids.items():
            assert assigned_ids.setdefault(url, url_id) == url_id

    store = Store(
        run_with_crash_and_restart(merge_and_check_ids, tmp_path / "store", batches)
    )
    assert_store_matches(store, ReferenceStore(awkward).ingest(awkward))
    assert_index_is_current(store)


def test_evictions(spark, awkward, updates, tmp_path):
    create_store(spark, awkward, tmp_path / "store")
    snapshot = run_with_crash_and_restart(
        evictions.evict_delivery, tmp_path / "store", updates
    )
    assert_same_rows(
        evictions.eviction_log(snapshot).collect(), monitors.stream_evictions(awkward)
    )
    assert_store_matches(Store(snapshot), ReferenceStore(awkward).evict(awkward))


def test_throughput(awkward, batches, tmp_path):
    snapshot = run_with_crash_and_restart(
        crawl_monitors.count_throughput, tmp_path / "out", batches
    )
    hourly_df = crawl_monitors.hourly_throughput(snapshot)
    assert_same_rows(hourly_df.collect(), monitors.stream_crawl_throughput(awkward))


def test_url_discovery(spark, awkward, batches, tmp_path):
    known_urls_df = DataFolder(spark, awkward.path).read("crawl_urls")
    discover = partial(crawl_monitors.discover_addresses, known=known_urls_df)
    actual_df = crawl_monitors.discovered_urls(
        run_with_crash_and_restart(discover, tmp_path / "out", batches)
    )
    assert_same_rows(actual_df.collect(), monitors.stream_url_discovery(awkward))


def test_content_changes(awkward, batches, tmp_path):
    snapshot = run_with_crash_and_restart(
        crawl_monitors.track_content_changes, tmp_path / "out", batches
    )
    changes_df = crawl_monitors.content_changes(snapshot)
    assert_same_rows(changes_df.collect(), monitors.stream_content_changes(awkward))


def test_outages(awkward, updates, tmp_path):
    snapshot = run_with_crash_and_restart(
        failure_monitors.detect_outages, tmp_path / "out", updates
    )
    outages_df = failure_monitors.host_outages(snapshot)
    assert_same_rows(outages_df.collect(), monitors.stream_host_outages(awkward))


def test_recoveries(awkward, updates, batches, tmp_path):
    combined_stream = failure_monitors.both_feeds(updates.stream, batches.stream)
    handler = failure_monitors.match_recoveries
    snapshot = run_with_crash_and_restart(
        handler, tmp_path / "out", updates, batches, stream=combined_stream
    )
    recoveries_df = failure_monitors.failure_recoveries(snapshot)
    assert_same_rows(
        recoveries_df.collect(), monitors.stream_failure_recoveries(awkward)
    )


def make_single_record_batch(spark, batch_id, url):
    payload = json.dumps([{"url": url, "content": f"text number {batch_id}"}])
    row = (batch_id, "crawler", datetime(2024, 4, 1), payload)
    return spark.createDataFrame([row], SCHEMAS["crawl_batches"])


def count_rewritten_partitions(before, after, table):
    """Count a table's rewritten partition folders, asserting that at least one is unchanged."""
    old, new = (set(snapshot.tables[table]["folders"]) for snapshot in (before, after))
    assert old & new
    return len(old - new)


def test_small_batch_rewrites_at_most_one_partition_and_reads_no_existing_postings(
    spark, datasets, tmp_path
):
    dataset = datasets["sf0.001"]
    reference = ReferenceStore(dataset)
    linked_ids = {row["destination_url_id"] for row in dataset["crawl_links"]}
    url = reference.address(min(reference.pages.keys() - linked_ids))
    store = create_store(spark, dataset, tmp_path).rebuild_index()
    before = service.merge_delivery(
        store.snapshot, make_single_record_batch(spark, 1, url)
    ).snapshot
    # Corrupt the postings and term dictionary so the second micro-batch fails if it reads them.
    files = (
        file
        for table in (POSTINGS, TERMS)
        for file in (tmp_path / table).rglob("*.parquet")
    )
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    after = service.merge_delivery(before, make_single_record_batch(spark, 2, url))
    for file, content in original_contents.items():
        file.write_bytes(content)

    for table in ("urls", "links", "redirects", "pages"):
        assert count_rewritten_partitions(before, after.snapshot, table) <= 1
    assert_index_is_current(after)
    in_use = {
        f"{tmp_path}/{f}" for t in after.snapshot.tables.values() for f in t["folders"]
    }
    unused = [
        folder.removeprefix("file:") for folder in after.snapshot.unused_folders()
    ]
    assert sum("/pages/" in folder for folder in unused) == 1
    assert not any(
        Path(used).is_relative_to(folder) for used in in_use for folder in unused
    )

    update = (1, url, 5, datetime(2024, 4, 2))
    failure_df = spark.createDataFrame([update], SCHEMAS["failure_updates"])
    evicted = evictions.evict_delivery(after.snapshot, failure_df)
    for table in ("links", "pages"):
        assert count_rewritten_partitions(after.snapshot, evicted.snapshot, table) <= 1
    assert_index_is_current(evicted)


def test_small_batch_rewrites_at_most_one_monitor_partition(spark, awkward, tmp_path):
    data = DataFolder(spark, awkward.path)
    batches_df = data.read("crawl_batches")
    updates_df = data.read("failure_updates")
    small_df = make_single_record_batch(spark, 10**15, "never seen")
    discover = partial(crawl_monitors.discover_addresses, known=data.read("crawl_urls"))
    combined_dfs = list(
        map(
            failure_monitors.both_feeds,
            (updates_df, updates_df.limit(0)),
            (batches_df, small_df),
        )
    )
    for table, handler, micro_batches in [
        ("discovered", discover, (batches_df, small_df)),
        ("changes", crawl_monitors.track_content_changes, (batches_df, small_df)),
        ("recoveries", failure_monitors.match_recoveries, combined_dfs),
    ]:
        before = handler(Snapshot.latest(spark, tmp_path / table), micro_batches[0])
        assert (
            count_rewritten_partitions(before, handler(before, micro_batches[1]), table)
            <= 1
        )


def test_discovery_pins_known_urls_at_first_start(spark, awkward, tmp_path):
    store = create_store(spark, awkward, tmp_path / "store")
    paths = store.snapshot.path, tmp_path / "out"
    get_known_urls = partial(crawl_monitors.urls_known_at_start, spark, *paths)
    initial_count = get_known_urls().count()
    merged = service.merge_delivery(
        store.snapshot, make_single_record_batch(spark, 1, "new")
    )
    assert merged.state.urls.count() > initial_count
    assert get_known_urls().count() == initial_count


def test_micro_batch_is_retried_after_write_conflict(updates, tmp_path):
    def publish_with_one_conflict(snapshot, _batch_df):
        if snapshot.version == 0:
            snapshot.publish(by_other=True)
        snapshot.publish(by_stream=True)

    updates.arrive(0)
    snapshot = process_available(
        updates.stream, str(tmp_path / "out"), "test", publish_with_one_conflict
    )
    assert snapshot.properties == {"by_other": True, "by_stream": True}


def test_service_creates_store_and_resumes(awkward, batches, tmp_path):
    for file_indices in ([0, 1], [2]):
        batches.arrive(*file_indices)
        store = service.CrawlService(batches.stream, str(tmp_path / "store")).run()
    expected = ReferenceStore().ingest(awkward)
    expected.ranks, _ = pagerank(expected)
    assert_store_matches(store, expected)


def test_service_refreshes_ranks_periodically_between_merges_and_tolerates_failures(
    spark, awkward, batches, tmp_path, monkeypatch
):
    events, ranked_while_idle = [], threading.Event()

    def slow_merge(_store, _batch_df):
        events.append("merge begins")
        time.sleep(0.5)
        events.append("merge ends")

    def failing_rank_refresh(_store, _settings):
        if (
            events[-2:] == ["merge ends", "rank"]
            and events.count("merge ends") == NUM_FILES
        ):
            ranked_while_idle.set()
        events.append("rank")
        raise RuntimeError("no luck")

    monkeypatch.setattr(service, "ingest_batches", slow_merge)
    monkeypatch.setattr(service, "refresh_ranks", failing_rank_refresh)
    path = create_store(spark, awkward, tmp_path / "store").snapshot.path
    batches.arrive(*range(NUM_FILES))
    crawl_service = service.CrawlService(
        batches.stream, path, rank_interval=0.1, poll_seconds=0.1
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(crawl_service.run)
        was_set = ranked_while_idle.wait(120)
        crawl_service.stop()
    assert was_set
    assert all(
        b == "merge ends" for a, b in zip(events, events[1:]) if a == "merge begins"
    )
    assert_store_matches(future.result(), ReferenceStore(awkward))
