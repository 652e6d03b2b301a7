"""Shortcut edges for traversing long chains, such as paginated archives, in O(log n) iterations.

A traversal advances one link per iteration, and crawls contain chains of thousands of links. If it
has not converged after ``PATIENCE`` iterations, shortcut edges are added to skip along the chains.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import materialize_measured
from crawlweave.plans.propagation import Graph, prepared_graph, iterate_until_converged
from crawlweave.plans.sessions import bind_to_session
from crawlweave.plans.skew import lookup_join

PATIENCE = 42


def converge_with_shortcuts(
    edges: DataFrame,
    start: Callable[[Graph], DataFrame],
    step: Callable[[Graph, DataFrame], DataFrame],
    build_shortcuts: Callable[[], DataFrame],
    completed_steps: int = 0,
) -> DataFrame:
    """Run ``iterate_until_converged`` over ``edges``, adding shortcuts if convergence is slow."""
    with prepared_graph(edges) as graph:
        values, converged = iterate_until_converged(
            start(graph), partial(step, graph), PATIENCE - completed_steps
        )
    if not converged:
        with prepared_graph(edges.unionByName(build_shortcuts())) as graph:
            values, _ = iterate_until_converged(values, partial(step, graph))
    return bind_to_session(values, edges.sparkSession)


def build_chain_shortcuts(edges: DataFrame) -> DataFrame:
    """Build shortcut edges (``source``, ``destination``, ``length``) along chains by path doubling.

    An edge extends a chain if its source has exactly one incoming edge, excluding the reverse edge.
    This covers trees and pages with both next and previous links. Each edge is the last edge of at
    most one such path per length.
    """
    edges = edges.filter("source != destination").select("source", "destination")
    predecessors = (
        edges.groupBy(F.expr("destination AS last"))
        .agg(
            F.count("*").alias("count"),
            F.array(F.min("source"), F.max("source")).alias("ways"),
        )
        .filter("count <= 2")
    )
    paths = (
        lookup_join(edges.withColumnRenamed("source", "last"), predecessors, "last")
        .withColumn("ways", F.expr("array_except(ways, array(destination))"))
        .filter("size(ways) = 1")
        .selectExpr("ways[0] AS source", "last AS second", "last", "destination")
    )
    levels, length = [], 2
    while True:
        paths, metrics = materialize_measured(paths, paths=F.count("*"))
        levels.append(paths.selectExpr("source", "destination", f"{length}L AS length"))
        # Once the length exceeds the path count, any longer path could only be following a cycle.
        if metrics["paths"] < length:
            return union_all(levels)
        prefixes = paths.selectExpr(
            "last AS source",
            "destination AS second",
            "struct(source, second) AS earlier",
        )
        paths = lookup_join(paths, prefixes, ["source", "second"])
        paths = paths.select("earlier.*", "last", "destination")
        length = 2 * length - 1
