"""Connected and strongly connected components of graphs with ``bigint`` node ids."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.graph.contraction import (
    contract_edges,
    symmetrize_edges,
    resolve_final_labels,
    resolve_parent_labels,
    with_endpoint_labels,
)
from crawlweave.operators.graph.shortcuts import (
    build_chain_shortcuts,
    converge_with_shortcuts,
)
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import materialize, materialize_measured
from crawlweave.plans.propagation import Graph, prepared_graph, iterate_until_converged
from crawlweave.plans.sessions import bind_to_session
from crawlweave.plans.skew import lookup_join

# The pivot node's label: the minimum bigint, so no other label is lower.
_PIVOT_LABEL = -(2**63)
# Iterations to run over all edges before pruning those that can no longer change a label.
INITIAL_STEPS = 9


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``id`` a ``label`` identifying its weakly connected component.

    Uses randomized contraction: each node merges with its lowest-hash neighbor, and the process
    repeats on the contracted graph. The number of levels is logarithmic in the node count, even
    for long chains.
    """
    edges = edges.filter("source != destination")
    levels = []
    while True:
        edges, metrics = materialize_measured(edges, edges=F.count("*"))
        if levels and not metrics["edges"]:
            return resolve_final_labels(levels)
        parent = F.expr(
            f"min_by(neighbor, xxhash64({len(levels)}, neighbor)) AS parent"
        )
        levels.append(
            materialize(
                resolve_parent_labels(symmetrize_edges(edges).groupBy("id").agg(parent))
            )
        )
        edges = (
            contract_edges(edges, levels[-1]).filter("source != destination").distinct()
        )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component_id`` (the minimum member id) and ``component_size``."""
    return _with_singletons(
        nodes, _assign_component_ids(label_connected_components(edges))
    )


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Like ``connected_components``, but group nodes that are mutually reachable by directed edges.

    ``region`` classifies each node relative to the largest component: 'core', 'in' (can reach it),
    'out' (reachable from it) or 'other'.

    Each pass labels every node with its minimum ancestor and minimum descendant under a random
    ordering. If the two match, the node belongs to that ancestor's component. Edges whose endpoints
    have different labels cannot be inside a component and are dropped before the next pass. The
    first pass pivots on the best-connected node, which nearly always finds the core and regions.
    """
    edges = materialize(edges.filter("source != destination"))
    pivot = _select_pivot(edges)
    region_labels = labels = _propagate_min_labels(edges, pivot)
    resolved_labels, remaining_edges = [], edges
    for seed in count(1):
        resolved_labels.append(
            labels.filter("upstream = downstream").selectExpr(
                "id", f"({seed}, upstream) AS label"
            )
        )
        unresolved_nodes = labels.filter("upstream != downstream").selectExpr(
            "id", "(upstream, downstream) AS label"
        )
        same_label_edges = with_endpoint_labels(
            remaining_edges, unresolved_nodes
        ).filter("source_label = destination_label")
        remaining_edges, edge_count = _trim_edges(
            same_label_edges.select("source", "destination")
        )
        if not edge_count:
            break
        labels = _propagate_min_labels(remaining_edges, pivot=seed, seed=seed)

    components = materialize(
        _with_singletons(nodes, _assign_component_ids(union_all(resolved_labels)))
    )
    sorted_by_size = components.orderBy(
        F.desc("component_size"), "component_id", F.col("id") != pivot
    )
    core_node = sorted_by_size.first()
    if core_node is not None and core_node.id != pivot:
        region_labels = _propagate_min_labels(edges, core_node.id)
    region_expr = f"""
        CASE WHEN component_id = {core_node.component_id if core_node else "NULL"} THEN 'core'
             WHEN downstream = {_PIVOT_LABEL} THEN 'in'
             WHEN upstream = {_PIVOT_LABEL} THEN 'out'
             ELSE 'other' END"""
    labeled_components = components.join(region_labels, "id", "left")
    return labeled_components.selectExpr(
        *components.columns, f"{region_expr} AS region"
    )


def _assign_component_ids(labels: DataFrame) -> DataFrame:
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, components, "label").drop("label")


def _with_singletons(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "id", "left").selectExpr(
        "id",
        "coalesce(component_id, id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, true, destination, false) AS (id, leaving)"
    )
    return endpoints.groupBy("id").agg(
        F.expr("count_if(leaving) AS edges_out"),
        F.expr("count_if(NOT leaving) AS edges_in"),
    )


def _select_pivot(edges: DataFrame) -> int:
    return (
        _compute_degrees(edges)
        .selectExpr("max_by(id, double(edges_in) * edges_out)")
        .first()[0]
        or 0
    )


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop the edges of nodes with zero in- or out-degree; return the rest and their count.

    Repeats as long as each pass removes at least half of the edges.
    """
    edges, metrics = materialize_measured(edges, edges=F.count("*"))
    while previous_count := metrics["edges"]:
        internal_nodes = _compute_degrees(edges).filter(
            "edges_in > 0 AND edges_out > 0"
        )
        for endpoint in ("source", "destination"):
            edges = lookup_join(
                edges, internal_nodes.selectExpr(f"id AS {endpoint}"), endpoint
            )
        edges, metrics = materialize_measured(edges, edges=F.count("*"))
        if metrics["edges"] * 2 > previous_count:
            break
    return edges, metrics["edges"]


def _propagate_min_labels(edges: DataFrame, pivot: int, seed: int = 0) -> DataFrame:
    """Compute each endpoint's minimum ``upstream`` and ``downstream`` label, including its own.

    A node's initial label is its hash, XOR-masked so that ``pivot`` gets the minimum. xxHash is a
    bijection on 64-bit values, so labels are unique. The pivot's label reaches most nodes quickly
    and is final, so edges into those nodes are pruned from the many later iterations.
    """
    label_expr = f"xxhash64({seed}, id) ^ xxhash64({seed}, {pivot}L) ^ {_PIVOT_LABEL}L"

    def initialize_labels(graph: Graph) -> DataFrame:
        return graph.nodes().selectExpr(
            "id",
            f"{label_expr} AS upstream",
            f"{label_expr} AS downstream",
            "true AS changed",
        )

    def propagate(graph: Graph, labels: DataFrame) -> DataFrame:
        return graph.exchange(
            labels,
            "min(IF(forward, upstream, NULL)) AS offered_up",
            "min(IF(forward, NULL, downstream)) AS offered_down",
            senders="changed",
        ).selectExpr(
            "id",
            "least(upstream, offered_up) AS upstream",
            "least(downstream, offered_down) AS downstream",
            "(offered_up < upstream OR offered_down < downstream) IS TRUE AS changed",
        )

    with prepared_graph(_add_reverse_edges(edges)) as graph:
        labels, converged = iterate_until_converged(
            initialize_labels(graph), partial(propagate, graph), INITIAL_STEPS
        )
    labels = bind_to_session(labels, edges.sparkSession)
    if converged:
        return labels

    labels = materialize(labels)
    receivers = labels.selectExpr(
        "id AS destination",
        "stack(2, true, upstream, false, downstream) AS (forward, label)",
    ).filter(f"label != {_PIVOT_LABEL}")
    active_edges = lookup_join(
        _add_reverse_edges(edges), receivers, ["destination", "forward"], "semi"
    )
    active_edges = materialize(active_edges)
    active_nodes = materialize(Graph(active_edges).nodes())
    updated_labels = converge_with_shortcuts(
        active_edges,
        lambda _: labels.join(active_nodes, "id", "semi"),
        propagate,
        lambda: _add_reverse_edges(build_chain_shortcuts(edges)),
        INITIAL_STEPS,
    )
    return materialize(
        labels.join(active_nodes, "id", "anti").unionByName(updated_labels)
    )


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, source, destination, true, destination, source, false)"
        " AS (source, destination, forward)"
    )
