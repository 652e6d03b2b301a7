"""Iterative message passing over a graph.

The edges are shuffled once, by source, and cached. Node values are checkpointed with the same
partitioning, so each iteration shuffles only its messages, which are combined map-side first.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil, inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.plans.lineage import (
    checkpoint,
    checkpoint_measured,
    materialize,
    materialize_measured,
)
from crawlweave.plans.sessions import bind_to_session, clone_session
from crawlweave.plans.skew import lookup_join

# A node with a higher out-degree is a hub. Its edges are salted into buckets of about this size.
HUB_DEGREE = 50_000
# Rows per partition: fewer are not worth the task overhead, more do not fit a task's hash tables.
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 4_000_000
# Number of fixed-point iterations that run as a single job between convergence checks.
STEPS_PER_CHECK = 3


@dataclass(frozen=True, eq=False)
class Graph:
    """A directed graph partitioned for iterative processing. Create one with ``prepared_graph``.

    Attributes:
        edges: The outgoing edges of non-hub nodes, partitioned by ``source``.
        hubs: Each ``hub`` with its number of ``parts``, or ``None`` if there are no hubs.
        hub_edges: The outgoing edges of hubs, partitioned by ``source`` and ``part``.
    """

    edges: DataFrame
    hubs: DataFrame | None = None
    hub_edges: DataFrame | None = None

    def nodes(self) -> DataFrame:
        """Return each edge endpoint's ``id`` and whether it has outgoing edges (``has_exit``)."""
        edges = self.edges.select("source", "destination")
        if self.hubs is not None:
            edges = edges.union(self.hub_edges.select("source", "destination"))
        endpoints = edges.selectExpr(
            "stack(2, source, true, destination, false) AS (id, has_exit)"
        )
        return endpoints.groupBy("id").agg(F.expr("max(has_exit) AS has_exit"))

    def send(self, values: DataFrame, *aggregates: str) -> DataFrame:
        """Send ``values`` along the edges and aggregate the messages per destination ``id``.

        Args:
            values: Node values, with at most one row per ``id``.
            aggregates: Named SQL aggregates over the edge's columns, the sender's values and its
                ``out_degree``.
        """
        values = values.withColumnRenamed("id", "source").hint("shuffle_hash")
        messages = self.edges.join(values, "source")
        if self.hubs is not None:
            replicated_values = self.hubs.join(
                values, F.expr("hub = source")
            ).selectExpr(
                "* EXCEPT (hub, parts)", "explode(sequence(0, parts - 1)) AS part"
            )
            hub_messages = self.hub_edges.join(
                replicated_values.hint("shuffle_hash"), ["source", "part"]
            )
            messages = messages.unionByName(hub_messages.drop("part"))
        return messages.groupBy(F.expr("destination AS id")).agg(
            *map(F.expr, aggregates)
        )

    def exchange(
        self, values: DataFrame, *aggregates: str, senders: str | None = None
    ) -> DataFrame:
        """Left join ``values`` to the ``aggregates`` from ``send``, null for nodes with no messages.

        If the SQL predicate ``senders`` is given, only matching nodes send messages.
        """
        values = bind_to_session(values, self.edges.sparkSession)
        received = self.send(values.filter(senders) if senders else values, *aggregates)
        return values.join(received.hint("shuffle_hash"), "id", "left")


@contextmanager
def prepared_graph(edges: DataFrame, node_count: int = 0) -> Iterator[Graph]:
    """Partition and cache ``edges`` (``source``, ``destination`` and other columns) for iteration.

    Checkpointing an adaptive plan loses its partitioning, so the graph uses a dedicated session
    with a fixed partition count based on its size. Use ``bind_to_session`` to move the final result
    back to the caller's session.

    Args:
        edges: The directed edges.
        node_count: The number of nodes. Provide it if many nodes may be isolated.
    """
    edges, metrics = materialize_measured(edges, edges=F.count("*"))
    split_graph = _split_off_hubs(edges, metrics["edges"])
    with _cached(
        split_graph,
        _create_iteration_session(edges.sparkSession, metrics["edges"] + node_count),
    ) as graph:
        yield graph


@contextmanager
def prepared_both_ways(edges: DataFrame) -> Iterator[tuple[Graph, Graph]]:
    """Like ``prepared_graph``, but yields the graph and its reverse."""
    edges, metrics = materialize_measured(edges, edges=F.count("*"))
    reversed_edges = edges.selectExpr("destination AS source", "source AS destination")
    graph, reversed_graph = (
        _split_off_hubs(df, metrics["edges"]) for df in (edges, reversed_edges)
    )
    session = _create_iteration_session(edges.sparkSession, metrics["edges"])
    with _cached(graph, session) as forward, _cached(
        reversed_graph, session
    ) as backward:
        yield forward, backward


def iterate_until_converged(
    values: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    max_iterations: float = inf,
) -> tuple[DataFrame, bool]:
    """Apply ``step`` until no row has ``changed`` set or ``max_iterations`` is reached.

    Both conditions are checked every ``STEPS_PER_CHECK`` iterations, so ``step`` must be safe to
    apply after convergence. Returns the final values and whether they converged.
    """
    iterations = 0
    while True:
        for _ in range(STEPS_PER_CHECK - 1):
            values = checkpoint(step(values), eager=False)
        values, metrics = checkpoint_measured(
            step(values), changed=F.count_if("changed")
        )
        iterations += STEPS_PER_CHECK
        if not metrics["changed"] or iterations >= max_iterations:
            return values, not metrics["changed"]


def _split_off_hubs(edges: DataFrame, edge_count: int) -> Graph:
    """Separate hub edges from the rest and return a ``Graph`` that is not yet partitioned."""
    if edge_count <= HUB_DEGREE:
        return Graph(edges)
    degrees = edges.groupBy("source").agg(F.count("*").alias("out_degree"))
    hubs = degrees.filter(f"out_degree > {HUB_DEGREE}")
    if hubs.isEmpty():
        return Graph(edges)
    hubs = materialize(
        hubs.selectExpr("*", f"ceil(out_degree / {HUB_DEGREE}) AS parts")
    )
    annotated_edges = materialize(lookup_join(edges, hubs, "source", "left"))
    return Graph(
        annotated_edges.filter("parts IS NULL").select(edges.columns),
        hubs.selectExpr("source AS hub", "parts"),
        annotated_edges.filter("parts IS NOT NULL").selectExpr(
            *edges.columns, "out_degree", "pmod(xxhash64(destination), parts) AS part"
        ),
    )


@contextmanager
def _cached(graph: Graph, session: SparkSession) -> Iterator[Graph]:
    """Partition the graph's tables by their join keys and cache them until the block exits."""
    out_degree = "count(*) OVER (PARTITION BY source) AS out_degree"
    tables = [bind_to_session(graph.edges, session).selectExpr("*", out_degree)]
    if graph.hubs is not None:
        tables.append(bind_to_session(graph.hubs, session).repartition("hub"))
        tables.append(
            bind_to_session(graph.hub_edges, session).repartition("source", "part")
        )
    try:
        yield Graph(*(table.persist() for table in tables))
    finally:
        for table in tables:
            table.unpersist()


def _create_iteration_session(spark: SparkSession, rows: int) -> SparkSession:
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(rows / MIN_PARTITION_ROWS)
    )
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        # The next two settings rely on size estimates, which are meaningless after a few iterations.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
        "spark.sql.shuffle.partitions": str(
            max(2, parallelism, ceil(rows / MAX_PARTITION_ROWS))
        ),
        # Iterations run no custom code, so these sessions can share Spark's codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return clone_session(spark, conf_overrides)
