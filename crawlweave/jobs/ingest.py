"""Jobs that ingest crawled pages into a store."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.jobs import side_tables
from crawlweave.jobs.maintenance import as_seen, fresh_updates
from crawlweave.operators.ingest import late, merge, payloads, staging
from crawlweave.operators.ingest.addresses import UrlLookup
from crawlweave.operators.ingest.replay import replay
from crawlweave.plans.concurrency import run_concurrently
from crawlweave.plans.lineage import materialize_measured
from crawlweave.plans.sieve import prefilter_by_keys
from crawlweave.plans.skew import lookup_join, unseen
from crawlweave.sources.archive import read_archive
from crawlweave.sources.snapshots import Tables
from crawlweave.sources.store import Store
from crawlweave.state import CrawlState

_HISTORY_TABLES = (side_tables.ADDRESS_HISTORY, side_tables.REDIRECT_HISTORY)


@dataclass(frozen=True, eq=False)
class LoadResult:
    """The updated ``store`` after a bulk load, with the ``url`` and ``outcome`` for each ``seq``."""

    store: Store
    outcomes: DataFrame


@dataclass(frozen=True, eq=False)
class _StagedBatches:
    """Accepted ``records`` from unprocessed batches, and the rows to append to the side tables."""

    records: DataFrame
    side_rows: Tables
    is_empty: bool


def ingest_batches(store: Store, batches: DataFrame) -> Store:
    """Merge JSON batches as if applied sequentially in (``received_at``, ``batch_id``) order.

    Invalid batches are not applied and go to ``REJECTED_BATCHES`` with their validation errors.
    Already processed batches are skipped and late-arriving batches are applied as if they had
    arrived in order, so the result does not depend on how batches are split across calls. In a
    partitioned store, only the affected partitions are rewritten.
    """
    staged, last_id = run_concurrently(
        batches.sparkSession,
        [lambda: _stage_batches(store, batches), store.state.highest_id],
    )
    if staged.is_empty:
        return store
    records = staged.records
    url_lookup = merge.build_lookup_for_records(
        store.state.replace(last_id=last_id), records
    )
    if store.is_partitioned:
        store = store.narrowed(_affected_keys(url_lookup))
    state, url_lookup, history = _with_history(store, records, url_lookup)
    return store.publish(
        merge.merge_records(state, records, url_lookup),
        changed_pages=url_lookup.ids_with("page_version", "url_id"),
        replace=history,
        append=staged.side_rows,
    )


def bootstrap_store(spark: SparkSession, archive_path: str, store_path: str) -> Store:
    """Build a new store from an archive of batches and publish it atomically."""
    ingest_batches(Store.new(spark, store_path), read_archive(spark, archive_path))
    return Store.open(spark, store_path)


def prepare_load(
    state: CrawlState, batch: DataFrame, now: datetime
) -> tuple[DataFrame, UrlLookup]:
    """Return the valid records of a typed batch and their URL lookup, ready to merge."""
    valid_records = staging.select_valid_records(batch)
    records, last_id = run_concurrently(
        batch.sparkSession,
        [lambda: staging.prepare_for_merge(valid_records, now), state.highest_id],
    )
    return records, merge.build_lookup_for_records(
        state.replace(last_id=last_id), records
    )


def bulk_load(store: Store, batch: DataFrame, now: datetime) -> LoadResult:
    """Merge one typed batch of any size, writing invalid records to ``QUARANTINED_RECORDS``.

    A record's outcome is the validation rule it violates, if any. Otherwise it is 'duplicate' (an
    earlier record has the same URL), 'page_taken' (merged, but an earlier record wrote its page)
    or 'merged'.
    """
    records, url_lookup = prepare_load(store.state, batch, now)
    validated = staging.with_validation_error(batch)
    invalid_records = validated.filter("rule IS NOT NULL")
    if side_tables.QUARANTINED_RECORDS in store.snapshot.tables:
        invalid_records = invalid_records.subtract(
            store.snapshot.read(side_tables.QUARANTINED_RECORDS)
        )
    updated_store = store.publish(
        merge.merge_records(store.state, records, url_lookup),
        changed_pages=url_lookup.ids_with("page_version", "url_id"),
        replace=_history_after_merge(store, *late.as_one_batch(records, url_lookup)),
        append={side_tables.QUARANTINED_RECORDS: invalid_records},
    )
    written_pages = url_lookup.rows.selectExpr(
        "url AS page_url", "page_version AS version", "true AS won"
    )
    merge_outcomes = records.join(
        written_pages, ["page_url", "version"], "left"
    ).selectExpr("seq", "IF(won, 'merged', 'page_taken') AS fate")
    outcomes = validated.join(merge_outcomes, "seq", "left").selectExpr(
        "seq", "url", "coalesce(rule, fate, 'duplicate') AS outcome"
    )
    return LoadResult(updated_store, outcomes)


def load_strict(store: Store, batch: DataFrame, now: datetime) -> Store:
    """Merge an entire typed batch, or raise ``merge.InvalidBatchError`` and change nothing."""
    records = merge.prepare_validated_records(batch, now)
    url_lookup = merge.build_lookup_for_records(store.state, records)
    return store.publish(
        merge.merge_records(store.state, records, url_lookup),
        changed_pages=url_lookup.ids_with("page_version", "url_id"),
        replace=_history_after_merge(store, *late.as_one_batch(records, url_lookup)),
    )


def replay_feeds(store: Store, batches: DataFrame, updates: DataFrame) -> Store:
    """Replay batches and failure updates interleaved in timestamp order, as in live processing.

    Already processed events are skipped, and the rest are assumed to be newer than all stored data.
    ``EVICTION_COUNTS`` records how many times this run evicted each URL.
    """
    staged = _stage_batches(store, batches)
    updates = fresh_updates(store, updates)
    result = replay(store.state, staged.records, updates)
    history = _history_after_merge(store, staged.records, result.book)
    return store.publish(
        result.state,
        replace={side_tables.EVICTION_COUNTS: result.evictions} | history,
        append=staged.side_rows | as_seen(updates),
    )


def _affected_keys(url_lookup: UrlLookup) -> Tables:
    """Return the keys of the rows a merge may change in each target table."""
    redirect_changes = url_lookup.rows.filter(
        "coalesce(redirect_version, clear_version) IS NOT NULL"
    )
    return {
        "urls": url_lookup.rows.select("id"),
        "links": url_lookup.ids_with("fetch_version", "source_url_id"),
        "redirects": redirect_changes.selectExpr("id AS source_url_id"),
        "pages": url_lookup.ids_with("page_version", "url_id"),
        side_tables.ADDRESS_HISTORY: url_lookup.rows.select("id"),
        side_tables.REDIRECT_HISTORY: redirect_changes.select("id"),
    }


def _with_history(
    store: Store, records: DataFrame, url_lookup: UrlLookup
) -> tuple[CrawlState, UrlLookup, Tables]:
    """Reconcile late-arriving records and return the updated state, lookup and history tables."""
    state = store.state
    history = late.first_history(records, url_lookup)
    if _HISTORY_TABLES[0] in store.snapshot.tables:
        previous_history = late.History(*map(store.snapshot.read, _HISTORY_TABLES))
        state, url_lookup, history = late.reconcile(
            state, records, url_lookup, previous_history
        )
    return (
        state,
        url_lookup,
        dict(zip(_HISTORY_TABLES, (history.addresses, history.redirect_writes))),
    )


def _history_after_merge(
    store: Store, records: DataFrame, url_lookup: UrlLookup
) -> Tables:
    """Return history tables recording this merge as the latest, so late batches cannot undo it."""
    return _with_history(store, records, url_lookup)[2]


def _stage_batches(store: Store, batches: DataFrame) -> _StagedBatches:
    new_batches = unseen(
        batches,
        store.snapshot.read(side_tables.SEEN_BATCHES, "batch_id bigint"),
        "batch_id",
    )
    validated, metrics = materialize_measured(
        payloads.check_batches(new_batches), rows=F.count("*")
    )
    errors = payloads.batch_faults(validated).groupBy("batch_id")
    errors = errors.agg(
        F.expr("sort_array(collect_list(struct(position, rule))) AS faults")
    )
    rejected = lookup_join(
        prefilter_by_keys(batches, errors, "batch_id"), errors, "batch_id"
    )
    side_rows = {
        side_tables.SEEN_BATCHES: validated.filter("position <= 0").select(
            "batch_id", "received_at", "rejected"
        ),
        side_tables.REJECTED_BATCHES: rejected.dropDuplicates(["batch_id"]),
    }
    return _StagedBatches(
        payloads.accepted(validated), side_rows, is_empty=not metrics["rows"]
    )
