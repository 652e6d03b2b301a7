"""Exact top-k search by integer inner product, with an impact-ordered score-at-a-time index.

Vectors are partitioned into shards of bounded size. Within a shard, each dimension's posting list
is split into segments of equal quantised impact, rounded away from zero. A query processes the
segments with a positive score contribution, largest first, so the accumulators plus the remaining
contributions are an upper bound on every score. It terminates early only once that bound proves
which rows can still reach the top k. Those candidates are then rescored from their exact vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlweave.llm.workers import (
    BLOCK_COMPONENTS,
    lengths_to_offsets,
    to_padded_matrix,
    ship_library,
)
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import materialize, materialize_measured
from crawlweave.plans.ordering import top_k_per_group

SHARD_ROWS = 32_768
BLOCK_QUERIES = 16_384

# Number of significant bits kept when a component is quantised to an impact.
_IMPACT_BITS = 5
# Fractions of a query's postings after which to check for early termination.
_THRESHOLD_SCHEDULE = np.array([0.5, 0.8, 0.92, 1.0])
# Upper bounds are sums of doubles; this factor keeps them valid despite rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class ImpactIndex:
    """A sharded, impact-ordered index stored as two materialized DataFrames.

    Attributes:
        rows: ``shard``, ``slot``, ``vec_id`` and ``vector``; slots are assigned in id order.
        segments: ``shard``, ``dimension``, signed ``impact`` and the ``slots`` with that impact.
        shards: The number of shards.
    """

    rows: DataFrame
    segments: DataFrame
    shards: int


def build_impact_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> ImpactIndex:
    """Index every ``vec_id`` and its integer ``vector``; other columns are ignored.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded.
    """
    vectors, num_shards = _deduplicate_vectors(vectors, shard_rows)
    slot = F.row_number().over(Window.partitionBy("shard").orderBy("vec_id")) - 1
    rows = materialize(
        vectors.withColumn("shard", _hash_partition_id(num_shards)).withColumn(
            "slot", slot
        )
    )
    step = f"pow(2, floor(log2(abs(double(value)))) + 1 - {_IMPACT_BITS})"
    segments = (
        rows.selectExpr("shard", "slot", "posexplode(vector) AS (dimension, value)")
        .filter("value != 0")
        .withColumn(
            "impact",
            F.expr(f"sign(value) * ceil(abs(double(value)) / {step}) * {step}"),
        )
        .groupBy("shard", "dimension", "impact")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )
    return ImpactIndex(rows, materialize(segments), num_shards)


def search_top_k(
    index: ImpactIndex, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have a ``vec_id`` and a ``vector`` and are filtered and deduplicated like indexed rows.
    The row with the query's own id is excluded, ties go to the smaller id, and scores are clamped
    to the int64 range. Each task searches one shard for one block of queries and emits up to ``k``
    rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries.sparkSession
    ship_library(spark)
    queries, num_blocks = _deduplicate_vectors(queries, block_queries)
    parallelism = spark.sparkContext.defaultParallelism
    num_blocks = max(num_blocks, math.ceil(parallelism / index.shards))

    def replicate_to_tasks(
        df: DataFrame, replica_column: str, num_replicas: int
    ) -> DataFrame:
        replicated = df.withColumn(
            replica_column, F.expr(f"explode(sequence(0, {num_replicas - 1}))")
        )
        with_task_id = replicated.withColumn(
            "task", F.expr(f"int(shard * {num_blocks} + block)")
        )
        return with_task_id.repartitionById(index.shards * num_blocks, "task").groupBy(
            "task"
        )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = []
        if len(shard) and len(query_block):
            searcher = ShardSearcher(shard)
            for query_id, vector in zip(
                query_block["vec_id"].to_pylist(), query_block["vector"]
            ):
                hits = searcher.top_k(query_id, vector.values.to_numpy(), k)
                results += [(query_id, *hit) for hit in hits]
        columns = np.array(results, np.int64).reshape(-1, 3).T
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    hits = (
        replicate_to_tasks(union_all([index.rows, index.segments]), "block", num_blocks)
        .cogroup(
            replicate_to_tasks(
                queries.withColumn("block", _hash_partition_id(num_blocks)),
                "shard",
                index.shards,
            )
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    top_hits = top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _deduplicate_vectors(
    vectors: DataFrame, partition_rows: int
) -> tuple[DataFrame, int]:
    """Return valid rows deduplicated by id, and the number of task-sized partitions they need."""
    deduplicated = (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND NOT exists(vector, value -> value IS NULL)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    materialized, stats = materialize_measured(
        deduplicated, rows=F.count("*"), values=F.sum(F.size("vector"))
    )
    return (
        materialized,
        max(stats["rows"] // partition_rows, (stats["values"] or 0) // BLOCK_COMPONENTS)
        + 1,
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


class ShardSearcher:
    """Score-at-a-time evaluation over the rows and segments of one shard."""

    def __init__(self, shard: pa.Table):
        rows = shard.filter(shard["slot"].is_valid()).sort_by("slot")
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = to_padded_matrix(rows["vector"])
        self._largest = np.abs(self._vectors, dtype=float).max(initial=0)

        segments = shard.filter(shard["slot"].is_null())
        dimensions = segments["dimension"].to_numpy()
        impacts = segments["impact"].to_numpy()
        posting_list_ids = 2 * dimensions + (impacts > 0)
        order = np.lexsort([-np.abs(impacts), posting_list_ids])
        self._dimensions = dimensions[order]
        self._impacts = impacts[order]
        self._slots = [
            s.values.to_numpy().astype(np.intp) for s in segments["slots"].take(order)
        ]
        self._lengths = np.array([len(slots) for slots in self._slots], np.int64)
        # Compute the decrease in a posting list's bound from each segment to the next.
        has_next = np.diff(posting_list_ids[order], append=-1) == 0
        self._falls = self._impacts - np.where(has_next, np.roll(self._impacts, -1), 0)
        self.postings_read = self.rows_rescored = 0

    def top_k(self, query_id: int, vector: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs by descending score, excluding ``query_id``."""
        width = self._vectors.shape[1]
        query = np.pad(vector[:width], (0, max(width - len(vector), 0)))
        candidates = self._possible_members(query, self._ids != query_id, k)
        scores = self._rescore(candidates, query)
        top_indices = _top_k_indices(scores, k)
        return list(
            zip(
                self._ids[candidates[top_indices]].tolist(),
                scores[top_indices].tolist(),
            )
        )

    def _possible_members(
        self, query: np.ndarray, eligible: np.ndarray, k: int
    ) -> np.ndarray:
        if eligible.sum() <= k:
            return np.flatnonzero(eligible)
        weights = query[self._dimensions]
        contributions = weights * self._impacts
        order = np.argsort(-contributions)[: np.count_nonzero(contributions > 0)]
        offsets = lengths_to_offsets(self._lengths[order])
        # Upper bound on the score a row can still gain from each segment onwards.
        max_remaining = np.append(
            np.cumsum((weights * self._falls)[order][::-1])[::-1], 0
        )

        accumulators = np.where(eligible, 0, -np.inf)
        cursor = 0
        for stop in np.unique(offsets.searchsorted(_THRESHOLD_SCHEDULE * offsets[-1])):
            if len(batch := order[cursor:stop]):
                slots = np.concatenate(
                    [self._slots[segment] for segment in batch.tolist()]
                )
                increments = np.repeat(contributions[batch], self._lengths[batch])
                accumulators += np.bincount(slots, increments, len(accumulators))
                self.postings_read += len(slots)
            cursor = stop
            top_slots = _top_k_indices(accumulators, 4 * k)
            threshold = np.sort(self._rescore(top_slots[eligible[top_slots]], query))[
                -k
            ]
            is_candidate = (
                accumulators + max_remaining[cursor]
            ) * _TOLERANCE_FACTOR >= threshold
            can_prune_unseen = max_remaining[cursor] * _TOLERANCE_FACTOR < threshold
            if can_prune_unseen and is_candidate.sum() * len(query) <= 4 * (
                offsets[-1] - offsets[cursor]
            ):
                break
        return np.flatnonzero(is_candidate)

    def _rescore(self, slots: np.ndarray, query: np.ndarray) -> np.ndarray:
        self.rows_rescored += len(slots)
        if (
            self._largest * np.abs(query, dtype=float).sum() * _TOLERANCE_FACTOR
            < _LONG.max
        ):
            return self._vectors[slots] @ query
        exact_scores = self._vectors[slots].astype(object) @ query.astype(object)
        return exact_scores.clip(_LONG.min, _LONG.max).astype(np.int64)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, largest first; ties go to the lower index."""
    indices = np.arange(len(values))
    if len(values) > k:
        indices = indices[values >= np.partition(values, -k)[-k]]
    return indices[np.lexsort([-indices, values[indices]])[::-1][:k]]
