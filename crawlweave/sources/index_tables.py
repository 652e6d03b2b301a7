"""Store and incrementally update a search index as snapshot tables.

An update appends new postings for the changed pages, tombstones for their old postings, and term
count deltas, so its I/O is proportional to the size of the change. Once enough tombstones
accumulate, compaction drops the stale postings and merges the deltas into the term dictionary.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.search.index import (
    SearchIndex,
    apply_term_deltas,
    count_terms,
    compute_index_stats,
    build_term_positions,
    build_postings,
    sum_per_field,
    compute_term_deltas,
)
from crawlweave.plans.concurrency import run_concurrently
from crawlweave.plans.frames import compute_partition_count
from crawlweave.plans.lineage import observe_metrics
from crawlweave.plans.sieve import only
from crawlweave.schemas import TEXT_FIELDS
from crawlweave.sources.snapshots import SnapshotDraft, Snapshot

POSTINGS = "index_postings"
PLACES = "index_places"
TERMS = "index_terms"
RETIRED = "index_retired"
TERM_CHANGES = "index_term_changes"
# Snapshot property that counts the updates since the index was built.
_GENERATION = "index_generation"
# Compact the postings when the ratio of tombstones to active pages exceeds this value.
MAX_RETIRED_SHARE = 0.5
# Target input per sort task, in text bytes or stored postings: a few hundred MB in memory.
TASK_TEXT_BYTES = 16_000_000
TASK_POSTINGS = 2_000_000


def has_index(snapshot: Snapshot) -> bool:
    return POSTINGS in snapshot.tables


def read_index(snapshot: Snapshot) -> SearchIndex:
    """Read the index that was published with ``snapshot``."""
    return SearchIndex(
        _read_active_rows(snapshot, POSTINGS),
        _current_terms(snapshot),
        **snapshot.properties["index"],
        places=(
            _read_active_rows(snapshot, PLACES) if PLACES in snapshot.tables else None
        ),
        sorted_by_term=True,
    )


def write_index(draft: SnapshotDraft, pages: DataFrame, places: bool = False) -> None:
    """Rebuild the index, with term positions if ``places`` is set or the old index had them."""
    draft.properties[_GENERATION] = 0
    num_partitions = _estimate_sort_partitions(pages)
    postings = draft.replace(
        POSTINGS,
        _prepare_postings_for_write(build_postings(pages, num_partitions), draft),
    )
    if places or PLACES in draft.tables:
        draft.replace(
            PLACES,
            _prepare_postings_for_write(
                build_term_positions(pages, num_partitions), draft
            ),
        )
    draft.drop(RETIRED)
    draft.drop(TERM_CHANGES)
    write_terms = partial(draft.replace, TERMS)
    page_count, field_lengths = _write_term_counts(
        write_terms, count_terms(postings), pages.count
    )
    draft.properties["index"] = compute_index_stats(page_count, field_lengths)


def update_index(
    draft: SnapshotDraft, before: DataFrame, after: DataFrame, changed: DataFrame
) -> None:
    """Incrementally update the published index. Old postings are recomputed from the old text.

    Args:
        draft: The next version of a snapshot that has an index.
        before: The pages before the change, or a subset that includes the changed pages.
        after: The same subset after the change.
        changed: The distinct ``url_id`` of every page that was written or deleted.
    """
    index = read_index(draft.base)
    draft.properties[_GENERATION] += 1
    old_pages, new_pages = (only(pages, changed, "url_id") for pages in (before, after))
    num_partitions = _estimate_sort_partitions(after, changed)
    appends = {
        POSTINGS: _prepare_postings_for_write(
            build_postings(new_pages, num_partitions), draft
        ),
        RETIRED: _with_generation(changed.select("url_id"), draft),
    }
    if PLACES in draft.tables:
        appends[PLACES] = _prepare_postings_for_write(
            build_term_positions(new_pages, num_partitions), draft
        )
    new_postings, *_ = run_concurrently(
        draft.base.spark, [partial(draft.append, *item) for item in appends.items()]
    )
    page_count, length_deltas = _write_term_counts(
        partial(draft.append, TERM_CHANGES),
        compute_term_deltas(new_postings, build_postings(old_pages)),
        lambda: index.page_count + after.count() - before.count(),
    )
    field_lengths = {
        field: index.total_length(field) + (delta or 0)
        for field, delta in length_deltas.items()
    }
    draft.properties["index"] = compute_index_stats(page_count, field_lengths)

    updated = draft.preview()
    if updated.read(RETIRED).count() > MAX_RETIRED_SHARE * page_count:
        for name in appends.keys() - {RETIRED}:
            num_partitions = compute_partition_count(
                updated.spark, updated.read(name).count(), TASK_POSTINGS
            )
            active_rows = _read_active_rows(updated, name).repartition(
                num_partitions, "url_id"
            )
            draft.replace(name, _prepare_postings_for_write(active_rows, draft))
        draft.replace(TERMS, _current_terms(updated))
        draft.drop(RETIRED)
        draft.drop(TERM_CHANGES)


def _current_terms(snapshot: Snapshot) -> DataFrame:
    terms = snapshot.read(TERMS)
    if TERM_CHANGES in snapshot.tables:
        terms = apply_term_deltas(terms, snapshot.read(TERM_CHANGES))
    return terms


def _read_active_rows(snapshot: Snapshot, name: str) -> DataFrame:
    rows = snapshot.read(name)
    if RETIRED in snapshot.tables:
        tombstones = snapshot.read(RETIRED).toDF("retired_id", "retired_in")
        rows = rows.join(
            tombstones,
            F.expr("url_id = retired_id AND generation < retired_in"),
            "anti",
        )
    return rows.drop("generation")


def _with_generation(rows: DataFrame, draft: SnapshotDraft) -> DataFrame:
    return rows.withColumn("generation", F.lit(draft.properties[_GENERATION]))


def _estimate_sort_partitions(pages: DataFrame, ids: DataFrame | None = None) -> int:
    """Estimate the partition count from the text size of ``pages``, optionally filtered to ``ids``.

    File size is a poor estimate: postings take over twenty times as much space during a sort.
    """
    text_sizes = pages.select(
        "url_id", F.octet_length(F.concat_ws(" ", *TEXT_FIELDS)).alias("bytes")
    )
    if ids is not None:
        text_sizes = text_sizes.join(ids, "url_id", "semi")
    total_bytes = text_sizes.agg(F.sum("bytes")).first()[0] or 0
    return compute_partition_count(pages.sparkSession, total_bytes, TASK_TEXT_BYTES)


def _prepare_postings_for_write(postings: DataFrame, draft: SnapshotDraft) -> DataFrame:
    """Add the generation and sort each partition by term to enable data skipping.

    Postings stay partitioned by page, which keeps file sizes balanced.
    """
    return _with_generation(postings, draft).sortWithinPartitions("term")


def _write_term_counts(
    write: Callable[[DataFrame], DataFrame],
    term_counts: DataFrame,
    count_pages: Callable[[], int],
) -> tuple[int, dict[str, int | None]]:
    """Write the term counts and return the page count and total term occurrences per field."""
    term_counts, observation = observe_metrics(
        term_counts, **sum_per_field("occurrences")
    )
    _, page_count = run_concurrently(
        term_counts.sparkSession, [lambda: write(term_counts), count_pages]
    )
    return page_count, observation.get
