"""Multilevel graph contraction: each group of merged nodes becomes one node of the next level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crawlweave.plans.skew import lookup_join

# Parent pointers to follow per node. Most trees are shallower and collapse into a single group.
_POINTER_JUMPS = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``id`` and ``neighbor``, keeping its other columns."""
    endpoints_expr = (
        "stack(2, source, destination, destination, source) AS (id, neighbor)"
    )
    return edges.selectExpr(endpoints_expr, "* EXCEPT (source, destination)")


def resolve_parent_labels(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to assign each ``id`` one of its ancestors as its ``label``.

    The pointers must form trees, each rooted at a node that points to itself or at two nodes that
    point to each other.
    """
    ancestors = parents.select("id", "parent")
    parent_lookup = parents.selectExpr("id AS below", "parent")
    for _ in range(_POINTER_JUMPS):
        ancestors = lookup_join(
            ancestors.selectExpr("id", "parent AS below"), parent_lookup, "below"
        )
    return ancestors.selectExpr("id", "least(below, parent) AS label")


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``source_label`` and ``destination_label``, dropping edges with an unlabeled endpoint."""
    for endpoint in ("source", "destination"):
        edges = lookup_join(
            edges,
            labels.selectExpr(f"id AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return edges


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their labels, using the smaller label as the source."""
    return with_endpoint_labels(edges, labels).selectExpr(
        "least(source_label, destination_label) AS source",
        "greatest(source_label, destination_label) AS destination",
        "* EXCEPT (source, destination, source_label, destination_label)",
    )


def resolve_final_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each first-level ``id`` to its final ``label``, joining the smallest levels first."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        label_lookup = labels.selectExpr("id AS label", "label AS final")
        joined = lookup_join(level, label_lookup, "label", "left")
        labels = joined.selectExpr("id", "coalesce(final, label) AS label")
    return labels
