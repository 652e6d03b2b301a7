"""Modularity-based community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.graph.contraction import (
    contract_edges,
    symmetrize_edges,
    resolve_final_labels,
    resolve_parent_labels,
)
from crawlweave.plans.lineage import materialize, materialize_measured
from crawlweave.plans.skew import lookup_join


def link_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Cluster non-isolated nodes into communities by greedily maximizing modularity.

    Each node starts in its own community. At each level, every community merges with the neighbor
    that gives the largest positive modularity gain (shared edges minus those expected from their
    degrees). This is the Clauset-Newman-Moore algorithm with each level's merges applied in
    parallel. The degree correction keeps hub pages from collapsing the crawl into one community.
    Iteration stops when no merge improves modularity.

    Returns one row per ``id`` with ``community_id`` (the minimum member id), ``community_size``,
    ``internal_edges`` and ``internal_share`` (the fraction of the community's total degree that is
    internal). A small community with many edges and a share near 1 indicates a link ring.

    Args:
        edges: Distinct edges without self-loops. Their direction is ignored.
        resolution: Higher values give smaller communities.
    """
    grouped_edges = edges.groupBy(
        F.least("source", "destination").alias("source"),
        F.greatest("source", "destination").alias("destination"),
    )
    weighted_edges, initial_metrics = materialize_measured(
        grouped_edges.agg(F.count("*").alias("weight")),
        edges=F.expr("coalesce(sum(weight), 0)"),
    )
    levels = []
    external_weight = initial_metrics["edges"]
    while True:
        parents = _select_best_neighbors(
            weighted_edges, resolution / max(2 * initial_metrics["edges"], 1)
        )
        levels.append(materialize(resolve_parent_labels(parents)))
        contracted = contract_edges(weighted_edges, levels[-1]).groupBy(
            "source", "destination"
        )
        weighted_edges, metrics = materialize_measured(
            contracted.agg(F.sum("weight").alias("weight")),
            outside=F.expr("coalesce(sum(IF(source = destination, 0, weight)), 0)"),
        )
        if metrics["outside"] == external_weight:
            return _add_community_stats(
                materialize(resolve_final_labels(levels)), weighted_edges
            )
        external_weight = metrics["outside"]


def _select_best_neighbors(
    weighted_edges: DataFrame, null_model_scale: float
) -> DataFrame:
    """Select each node's ``parent``: the neighbor with the best positive gain, otherwise itself."""
    adjacency = symmetrize_edges(weighted_edges)
    volumes = adjacency.groupBy("id").agg(F.sum("weight").alias("volume"))
    adjacency = lookup_join(
        lookup_join(adjacency, volumes, "id"),
        volumes.toDF("neighbor", "other_volume"),
        "neighbor",
    )
    gain_expr = f"IF(id = neighbor, 0, weight - double(volume) * other_volume * {null_model_scale}D) AS gain"
    # Break ties with a tiny deterministic jitter that is the same for both endpoints.
    jitter_expr = "xxhash64(least(id, neighbor), greatest(id, neighbor)) * 1e-28"
    parent_expr = (
        f"IF(max(gain) > 0, max_by(neighbor, gain * (1 + {jitter_expr})), id) AS parent"
    )
    return (
        adjacency.selectExpr("id", "neighbor", gain_expr)
        .groupBy("id")
        .agg(F.expr(parent_expr))
    )


def _add_community_stats(labels: DataFrame, community_edges: DataFrame) -> DataFrame:
    """Add community statistics to each node, using the contracted graph ``community_edges``."""
    internal_weight_expr = "sum(IF(id = neighbor, weight, 0))"
    edge_stats = symmetrize_edges(community_edges).groupBy(F.col("id").alias("label"))
    edge_stats = edge_stats.agg(
        F.expr(f"{internal_weight_expr} DIV 2 AS internal_edges"),
        F.expr(f"{internal_weight_expr} / sum(weight) AS internal_share"),
    )
    communities = labels.groupBy("label").agg(
        F.min("id").alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup_join(labels, communities.join(edge_stats, "label"), "label").drop(
        "label"
    )
