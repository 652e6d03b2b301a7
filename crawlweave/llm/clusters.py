"""Cluster near-duplicate pairs into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.llm.workers import ship_library
from crawlweave.operators.graph.contraction import (
    contract_edges,
    symmetrize_edges,
    resolve_final_labels,
    resolve_parent_labels,
)
from crawlweave.plans.lineage import materialize, materialize_measured
from crawlweave.plans.skew import lookup_join

# Maximum number of edges (8 MB) to process with union-find in a single task.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``id`` that has an edge with its ``component_id``, the smallest reachable id.

    Distributed contraction shrinks the ``source``/``destination`` graph, in a logarithmic number of
    rounds, until at most ``max_task_edges`` edges remain. A single task then processes the rest,
    which avoids many small final rounds.
    """
    ship_library(edges.sparkSession)
    levels = []
    while True:
        edges, metrics = materialize_measured(
            edges.filter("source != destination"), links=F.count("*")
        )
        if metrics["links"] <= max_task_edges:
            break
        parent = F.expr(
            f"min_by(neighbor, xxhash64({len(levels)}, neighbor)) AS parent"
        )
        levels.append(
            materialize(
                resolve_parent_labels(symmetrize_edges(edges).groupBy("id").agg(parent))
            )
        )
        edges = contract_edges(edges, levels[-1]).distinct()
    labels = materialize(
        edges.coalesce(1).mapInArrow(_find_local_components, "id long, label long")
    )
    if not levels:
        return labels.withColumnRenamed("label", "component_id")
    labels = materialize(resolve_final_labels([*levels, labels]))
    component_ids = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    return materialize(lookup_join(labels, component_ids, "label").drop("label"))


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` and ``right`` pairwise in ``roots``; each set's root is its smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.array([batch["source"], batch["destination"]]) for batch in batches]
    if endpoints:
        ids, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(ids))
        union_components(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"id": ids, "label": ids[roots]})
