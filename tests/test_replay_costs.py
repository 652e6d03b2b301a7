"""Test that replaying failure updates shuffles only the affected URLs."""

from datetime import datetime

from crawlweave.operators.ingest.replay import replay
from crawlweave.operators.ingest.staging import prepare_for_merge
from crawlweave.plans import sieve
from crawlweave.plans.frames import empty_frame, literal_frame, union_all
from crawlweave.plans.lineage import materialize
from crawlweave.schemas import STAGED_PAGES
from crawlweave.state import CrawlState
from tests.comparison import assert_same_rows
from tests.costs import measured_costs, without_broadcasts


def test_sparse_left_join_handles_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", 1)
    urls = [None, "", "7", *map(str, range(200))]
    notes = {"": -1} | {str(n): n for n in range(0, 300, 7)}
    urls_df = spark.createDataFrame(zip(urls), "url string")
    lookup_df = spark.createDataFrame(
        [(None, 0), *notes.items()], "url string, note int"
    )
    expected = [(url, notes.get(url)) for url in urls]
    assert_same_rows(
        sieve.sparse_left_join(urls_df, lookup_df, "url").collect(), expected
    )


def test_failure_update_does_not_shuffle_unaffected_urls(spark):
    session = without_broadcasts(spark)
    url_count = 5000
    empty_state = CrawlState.of(session)
    urls_df = session.range(url_count).selectExpr("id", "string(id) AS url")
    redirect_df = literal_frame(
        session, [(2, 1)], "source_url_id long, destination_url_id long"
    )
    state = empty_state.replace(
        urls=materialize(union_all([empty_state.urls, urls_df])),
        redirects=materialize(union_all([empty_state.redirects, redirect_df])),
    )
    links_expr = f"transform(sequence(0, {url_count - 1}), n -> string(n)) AS links"
    fetched_df = session.range(1).selectExpr(
        "id AS seq", "'0' AS url", "'text' AS content", links_expr
    )
    batch_df = union_all([empty_frame(session, STAGED_PAGES), fetched_df])
    records = prepare_for_merge(batch_df, datetime(2024, 3, 1))
    failure_df = session.range(1).selectExpr(
        "id update_id",
        "'1' url",
        "5S failed_tries",
        "TIMESTAMP_NTZ '2024-03-02' reported_at",
    )
    updates_df = materialize(failure_df)
    with measured_costs(spark) as costs:
        result = replay(state, records, updates_df)
    assert result.evictions.collect() == [("1", 1)]
    assert result.book.rows.count() == url_count - 1
    # Building the URL lookup table shuffles each URL three times: as a batch reference,
    # as a stored row, and into its target partition.
    assert 0 < costs.shuffled_rows < 4 * url_count
