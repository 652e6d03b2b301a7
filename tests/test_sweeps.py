"""Tests that the strongly connected components search prunes converged parts of the graph."""

from itertools import pairwise, permutations

from crawlweave.operators.graph.components import strongly_connected_components
from crawlweave.plans import propagation
from tests.brute_force import graph
from tests.comparison import assert_same_rows


def test_late_iterations_skip_converged_clique_edges(spark, monkeypatch):
    edge_counts = []
    original_cached = propagation._cached

    def count_edges_and_cache(tables, session):
        edge_counts.append(tables.edges.count())
        return original_cached(tables, session)

    monkeypatch.setattr(propagation, "_cached", count_edges_and_cache)
    clique_edges = [*permutations(range(30), 2)]
    path_edges = [*pairwise([0, *range(30, 45), 1])]
    edges = [*clique_edges, *path_edges, (44, 45), (46, 30)]
    edges_df = spark.createDataFrame(edges, "source long, destination long")
    actual = strongly_connected_components(spark.range(48), edges_df).collect()
    assert_same_rows(actual, graph.circuits(range(48), edges))
    assert edge_counts[-1] < len(clique_edges) / 10
