"""Additional link graph ranking signals: mass-conserving random walk with restart, and HITS."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.graph.pagerank import INITIAL_DELTA, RankSettings
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import (
    checkpoint,
    checkpoint_measured,
    materialize_measured,
)
from crawlweave.plans.propagation import Graph, prepared_both_ways, prepared_graph
from crawlweave.plans.sessions import bind_to_session

# Number of HITS iterations between the checkpoints that normalize the scores to sum to 1.
_HITS_ITERATIONS_PER_CHECK = 3


def compute_random_walk_rank(
    edges: DataFrame, seeds: DataFrame, settings: RankSettings = RankSettings()
) -> DataFrame:
    """Compute the ``rank`` of each ``id`` reached by a random walk with restart. Ranks sum to 1.

    Using all nodes as ``seeds`` gives standard PageRank; using a trusted subset gives TrustRank.

    Args:
        edges: ``source`` and ``destination``, and optionally ``share``, the fraction of the source's
            rank sent along the edge. Without it, rank is split evenly across outgoing edges.
        seeds: The distinct ``id``s to restart from. The walk always restarts after a dangling node.
        settings: The damping factor and stopping criteria.
    """
    seeds, seed_metrics = materialize_measured(seeds.select("id"), rows=F.count("*"))
    if not seed_metrics["rows"]:
        return seeds.withColumn("rank", F.lit(0.0))
    inflow = f"sum(rank {'* share' if 'share' in edges.columns else '/ out_degree'}) AS inflow"
    dangling_mass = F.expr("sum(IF(has_exit, 0, rank))")

    with prepared_graph(edges, seed_metrics["rows"]) as graph:
        nodes = union_all(
            [
                graph.nodes(),
                seeds.withColumn("restart", F.lit(1 / seed_metrics["rows"])),
            ]
        )
        nodes = nodes.groupBy("id").agg(
            F.expr("coalesce(max(restart), 0) AS restart"),
            F.expr("max(has_exit) AS has_exit"),
        )
        ranks, metrics = checkpoint_measured(
            nodes.selectExpr("*", "restart AS rank"), stranded=dangling_mass
        )
        iterations = 0
        while settings.goes_on(iterations, metrics.get("delta", INITIAL_DELTA)):
            restart_mass = 1 - settings.damping + settings.damping * metrics["stranded"]
            rank = f"{restart_mass}D * restart + {settings.damping}D * coalesce(inflow, 0) AS rank"
            propagated = graph.exchange(ranks, inflow, senders="rank > 0")
            ranks, metrics = checkpoint_measured(
                propagated.selectExpr(
                    "id", "restart", "has_exit", rank, "rank AS old_rank"
                ),
                stranded=dangling_mass,
                delta=F.expr("sum(abs(rank - old_rank))"),
            )
            iterations += 1
    return (
        bind_to_session(ranks, edges.sparkSession)
        .filter("rank > 0")
        .select("id", "rank")
    )


def compute_hits_scores(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute Kleinberg's ``hub`` and ``authority`` scores per ``id`` in ``edges``. Each sums to 1.

    Each iteration sets a node's authority to the sum of its in-neighbors' hub scores, then its hub
    score to the sum of its out-neighbors' authorities. Both updates are linear, so normalization
    can be deferred.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")

    def propagate(graph: Graph, scores: DataFrame) -> DataFrame:
        return checkpoint(graph.send(scores, "sum(score) AS score"), eager=False)

    def normalize(scores: DataFrame) -> DataFrame:
        scores, metrics = checkpoint_measured(scores, total=F.sum("score"))
        return scores.selectExpr("id", f"score / {metrics['total'] or 1.0}D AS score")

    with prepared_both_ways(edges) as (links, backlinks):
        authorities = propagate(links, links.nodes().selectExpr("id", "1D AS score"))
        for iteration in range(1, iterations):
            if iteration % _HITS_ITERATIONS_PER_CHECK == 0:
                authorities = normalize(authorities)
            authorities = propagate(links, propagate(backlinks, authorities))
        authorities = normalize(authorities)
        hubs = normalize(propagate(backlinks, authorities))
    hubs = bind_to_session(hubs, edges.sparkSession)
    joined = hubs.toDF("id", "hub").join(
        authorities.toDF("id", "authority"), "id", "full"
    )
    return joined.fillna(0.0, ["hub", "authority"])
