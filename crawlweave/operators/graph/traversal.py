"""Graph traversals: link depth, reachability estimates and redirect chain resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.functions.pairs import sortable_pair
from crawlweave.operators.graph.shortcuts import (
    build_chain_shortcuts,
    converge_with_shortcuts,
)
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import checkpoint, materialize, materialize_measured
from crawlweave.plans.propagation import Graph, prepared_graph
from crawlweave.plans.sessions import bind_to_session
from crawlweave.plans.skew import lookup_join

# The HTTP status codes of a permanent redirect.
PERMANENT_REDIRECTS = (301, 308)


def compute_link_depths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the ``depth`` and nearest seed (``start``) of each ``id`` reachable from ``seeds``.

    Runs a multi-source breadth-first search in which only updated nodes send messages. Ties go to
    the lowest seed id. With shortcuts, a node may be reached again by a shorter path, so candidate
    depths are compared with its current depth.
    """

    def initialize_depths(graph: Graph) -> DataFrame:
        nodes = (
            union_all([graph.nodes(), seeds])
            .groupBy("id")
            .agg(F.min("start").alias("start"))
        )
        return nodes.selectExpr(
            "*", "nvl2(start, 0L, NULL) AS depth", "isnotnull(start) AS changed"
        )

    def expand_frontier(graph: Graph, nodes: DataFrame) -> DataFrame:
        candidate_exprs = (
            "min(depth + length) AS offered",
            f"min_by(start, {sortable_pair('depth + length', 'start')}) AS via",
        )
        update_condition = (
            "offered IS NOT NULL AND (depth IS NULL OR (offered, via) < (depth, start))"
        )
        return graph.exchange(nodes, *candidate_exprs, senders="changed").selectExpr(
            "id",
            "least(depth, offered) AS depth",
            f"IF({update_condition}, via, start) AS start",
            f"{update_condition} AS changed",
        )

    seeds = materialize(seeds.selectExpr("id", "id AS start"))
    unit_edges = edges.selectExpr("*", "1L AS length")
    nodes = converge_with_shortcuts(
        unit_edges,
        initialize_depths,
        expand_frontier,
        lambda: build_chain_shortcuts(edges),
    )
    return nodes.filter("depth IS NOT NULL").selectExpr(
        "id", "int(depth) AS depth", "start"
    )


def supporters(edges: DataFrame, max_hops: int = 3, precision: int = 9) -> DataFrame:
    """For each ``id`` with an incoming edge, return its exact in-degree (``direct``) and the
    estimated number of other nodes that can reach it within ``max_hops`` hops.

    Every node holds a HyperLogLog sketch of the nodes that reach it and merges its predecessors'
    sketches once per hop (Boldi, Rosa and Vigna, HyperANF). A sketch has ``2 ** precision``
    registers regardless of cardinality; the default gives a standard error below 5%.

    Args:
        edges: Distinct edges without self-loops.
        max_hops: The maximum path length, at least 1.
        precision: The base-2 logarithm of the sketch size.
    """
    with prepared_graph(edges) as graph:
        sketches = (
            graph.nodes()
            .groupBy("id")
            .agg(F.hll_sketch_agg("id", precision).alias("ball"))
        )
        incoming_expr = f"hll_sketch_agg(source, {precision}) AS arriving"
        sketches = graph.exchange(sketches, incoming_expr, "count(*) AS direct")
        merge_exprs = (
            "id",
            "direct",
            "coalesce(hll_union(ball, arriving), ball) AS ball",
        )
        sketches = sketches.selectExpr(*merge_exprs)
        for _ in range(max_hops - 1):
            sketches = graph.exchange(
                checkpoint(sketches), "hll_union_agg(ball) AS arriving"
            )
            sketches = sketches.selectExpr(*merge_exprs)
        estimate_expr = "greatest(direct, hll_sketch_estimate(ball) - 1) AS supporters"
        counts = checkpoint(
            sketches.filter("direct > 0").selectExpr("id", "direct", estimate_expr)
        )
    return bind_to_session(counts, edges.sparkSession)


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """Resolve each redirect chain to its ``final_url_id`` and ``hops``, or flag it in ``loops``.

    Uses pointer jumping: each pass joins every unresolved path to the path starting at its end,
    doubling its length. If a pass resolves no paths, the rest are in or lead into cycles.
    """
    sources = redirects.selectExpr("source_url_id AS end_id", "true AS goes_on")
    first_hops = redirects.selectExpr(
        "source_url_id",
        "destination_url_id AS end_id",
        "1L AS hops",
        f"redirect_type IN {PERMANENT_REDIRECTS} AS permanent",
    )
    paths = lookup_join(first_hops, sources, "end_id", "left").fillna(
        {"goes_on": False}
    )
    previous_unresolved = None
    while True:
        paths, metrics = materialize_measured(paths, open=F.count_if("goes_on"))
        if metrics["open"] in (0, previous_unresolved):
            break
        previous_unresolved = metrics["open"]
        next_paths = paths.selectExpr("source_url_id AS end_id", "struct(*) AS next")
        extended = lookup_join(
            paths.filter("goes_on"), next_paths, "end_id"
        ).selectExpr(
            "source_url_id",
            "next.end_id",
            "hops + next.hops AS hops",
            "permanent AND next.permanent AS permanent",
            "next.goes_on",
        )
        paths = paths.filter("NOT goes_on").unionByName(extended).hint("rebalance")
    return paths.selectExpr(
        "source_url_id",
        "IF(goes_on, NULL, end_id) AS final_url_id",
        "int(IF(goes_on, NULL, hops)) AS hops",
        "IF(goes_on, NULL, permanent) AS permanent",
        "goes_on AS loops",
    )
