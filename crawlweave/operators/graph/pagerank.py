"""The engine's PageRank variant.

It intentionally differs from standard PageRank. Each iteration ranks only the destinations of
ranked sources, so URLs unreachable from a cycle drop out. The rank of dangling nodes is not
redistributed, so the total falls below 1. See ``centrality`` for the mass-conserving variant.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.graph.resolution import get_link_edges
from crawlweave.plans.frames import literal_frame
from crawlweave.plans.lineage import checkpoint, checkpoint_measured
from crawlweave.plans.propagation import Graph, prepared_graph, iterate_until_converged
from crawlweave.plans.sessions import bind_to_session
from crawlweave.state import CrawlState

# The delta assumed before the first iteration.
INITIAL_DELTA = 1.0


@dataclass(frozen=True)
class RankSettings:
    """PageRank parameters and stopping criteria.

    Attributes:
        damping: The fraction of a URL's rank distributed over its outgoing links.
        epsilon: Convergence tolerance. Ranking stops once an iteration's L1 delta is below this.
        max_iterations: The iteration limit. Reaching it is not an error.
    """

    damping: float = 0.85
    epsilon: float = 0.0001
    max_iterations: int = 100

    def goes_on(self, iterations: int, delta: float | None) -> bool:
        return (
            delta is not None
            and delta >= self.epsilon
            and iterations < self.max_iterations
        )


class IterationStats(NamedTuple):
    """Metrics for one iteration. ``delta`` is ``None`` if no URLs were ranked."""

    iteration: int
    ranked_urls: int
    rank_sum: float
    delta: float | None


@dataclass(frozen=True, eq=False)
class RankingResult:
    """A run's final ``ranks`` (``url_id``, ``rank``) and per-iteration metrics (``steps``)."""

    ranks: DataFrame
    steps: tuple[IterationStats, ...] = ()

    @property
    def iterations(self) -> int:
        return len(self.steps)

    @property
    def delta(self) -> float | None:
        return self.steps[-1].delta if self.steps else INITIAL_DELTA

    def report(self) -> DataFrame:
        """Return one row of metrics per iteration."""
        schema = "iteration int, ranked_urls bigint, rank_sum double, delta double"
        return literal_frame(self.ranks.sparkSession, self.steps, schema)


def initialize_ranks(
    urls: DataFrame, url_count: int, known: DataFrame | None = None
) -> DataFrame:
    """Initialize each URL's rank from ``known``, defaulting to ``1 / url_count``."""
    uniform_rank = F.lit(1 / max(url_count, 1))
    ids = urls.selectExpr("id AS url_id")
    if known is None:
        return ids.withColumn("rank", uniform_rank)
    return ids.join(known, "url_id", "left").withColumn(
        "rank", F.coalesce("rank", uniform_rank)
    )


def pagerank(
    state: CrawlState, settings: RankSettings = RankSettings(), warm_start: bool = False
) -> RankingResult:
    """Rank the resolved link graph from uniform ranks, or from published ones if ``warm_start``."""
    return pagerank_sweep(state, {"only": settings}, warm_start)["only"]


def pagerank_sweep(
    state: CrawlState, settings: Mapping[str, RankSettings], warm_start: bool = False
) -> dict[str, RankingResult]:
    """Run ``pagerank`` for several named configurations, sharing each pass over the edges.

    Each configuration is a column of the rank vector and is dropped when its own run finishes.
    """
    url_count = state.urls.count()
    initial_ranks = initialize_ranks(
        state.urls, url_count, state.ranks if warm_start else None
    )
    results = {name: RankingResult(initial_ranks) for name in settings}
    columns = {name: f"rank_{index}" for index, name in enumerate(settings)}
    vector = initial_ranks.selectExpr(
        "url_id AS id", *(f"rank AS {column}" for column in columns.values())
    )

    def get_active_runs() -> dict[str, str]:
        return {
            name: columns[name]
            for name, result in results.items()
            if url_count and settings[name].goes_on(result.iterations, result.delta)
        }

    with prepared_graph(get_link_edges(state), url_count) as graph:
        while active_runs := get_active_runs():
            damping_factors = {
                column: settings[name].damping for name, column in active_runs.items()
            }
            vector, metrics = checkpoint_measured(
                _run_iteration(graph, vector, url_count, damping_factors),
                ranked=F.count("*"),
                **{f"sum_{column}": F.sum(column) for column in damping_factors},
                **{
                    f"delta_{column}": _l1_distance(column, f"old_{column}")
                    for column in damping_factors
                },
            )
            for name, column in active_runs.items():
                history = results[name].steps
                rank_sum, delta = (
                    metrics[f"sum_{column}"] or 0.0,
                    metrics[f"delta_{column}"],
                )
                results[name] = RankingResult(
                    vector.selectExpr("id AS url_id", f"{column} AS rank"),
                    (
                        *history,
                        IterationStats(
                            len(history) + 1, metrics["ranked"], rank_sum, delta
                        ),
                    ),
                )
    spark = state.urls.sparkSession
    return {
        name: RankingResult(bind_to_session(r.ranks, spark), r.steps)
        for name, r in results.items()
    }


def compute_rank_delta(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return one row with the L1 distance over URLs in both rankings, or null if there are none."""
    joined = new.join(old.withColumnRenamed("rank", "old_rank"), "url_id")
    return joined.agg(_l1_distance("rank", "old_rank").alias("delta"))


def find_rank_dropouts(
    state: CrawlState, steps: int = RankSettings.max_iterations
) -> DataFrame:
    """Return the URLs that lose their rank within ``steps`` iterations, with ``dropped_at_step``.

    A URL drops out one iteration after the last of its sources. Only newly dropped URLs send
    messages, so each edge is used at most once.
    """

    def propagate_dropouts(nodes: DataFrame) -> DataFrame:
        aggregated = graph.exchange(
            nodes, "count(*) AS lost", "max(step) + 1 AS due", senders="changed"
        )
        drop_condition = f"(lost = sources AND due <= {steps}) IS TRUE"
        return aggregated.selectExpr(
            "id",
            "sources - coalesce(lost, 0) AS sources",
            f"IF({drop_condition}, due, step) AS step",
            f"{drop_condition} AS changed",
        )

    with prepared_graph(get_link_edges(state), state.urls.count()) as graph:
        nodes = graph.exchange(
            state.urls.select("id"), "count(*) AS sources"
        ).selectExpr(
            "*", "IF(sources IS NULL, 1, NULL) AS step", "sources IS NULL AS changed"
        )
        nodes, _ = iterate_until_converged(
            checkpoint(nodes, eager=False), propagate_dropouts
        )
    dropped = bind_to_session(nodes, state.urls.sparkSession).filter(f"step <= {steps}")
    return dropped.selectExpr("id AS url_id", "step AS dropped_at_step")


def _run_iteration(
    graph: Graph, vector: DataFrame, url_count: int, damping_factors: dict[str, float]
) -> DataFrame:
    """Compute the next rank vector, keeping each column's previous value as ``old_<column>``."""
    contribution_exprs = [
        f"sum({column} / out_degree) AS into_{column}" for column in damping_factors
    ]
    rank_exprs = [
        f"{(1 - damping) / url_count}D + {damping}D * into_{column} AS {column}"
        for column, damping in damping_factors.items()
    ]
    return (
        graph.exchange(vector, *contribution_exprs)
        .filter(f"into_{next(iter(damping_factors))} IS NOT NULL")
        .selectExpr(
            "id",
            *rank_exprs,
            *(f"{column} AS old_{column}" for column in damping_factors),
        )
    )


def _l1_distance(new: str, old: str) -> Column:
    return F.expr(f"sum(abs({new} - {old}))")
