"""Triangle counts and local clustering coefficients, used as link farm signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.plans.lineage import materialize
from crawlweave.plans.skew import lookup_join


def compute_neighborhood_density(edges: DataFrame) -> DataFrame:
    """Compute the local clustering coefficient (``density``) of each ``id``.

    Also returns its counts of ``neighbors``, reciprocal neighbors (``mutual``) and ``triangles``.

    Args:
        edges: Distinct directed edges without self-loops.
    """
    pairs = materialize(
        edges.groupBy(
            F.least("source", "destination").alias("a"),
            F.greatest("source", "destination").alias("b"),
        ).agg(F.expr("count(*) = 2 AS mutual"))
    )
    degrees = (
        pairs.selectExpr("explode(array(a, b)) AS id", "mutual")
        .groupBy("id")
        .agg(F.count("*").alias("neighbors"), F.count_if("mutual").alias("mutual"))
    )
    density_expr = "IF(neighbors < 2, 0D, 2D * triangles / neighbors / (neighbors - 1))"
    node_stats = degrees.join(_count_triangles(pairs, degrees), "id", "left").fillna(
        {"triangles": 0}
    )
    return node_stats.withColumn("density", F.expr(density_expr))


def _count_triangles(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count each node's triangles without enumerating neighbor pairs.

    Each edge is oriented toward its higher-degree endpoint. With ``m`` edges, this bounds the
    out-degree by ``sqrt(2 * m)``, and the largest hub has no successors. Each triangle appears
    exactly once, as a common successor of an edge's endpoints, so an edge only needs to carry the
    successors of its ``low`` endpoint that sort after its ``high`` endpoint.
    """
    for endpoint in ("a", "b"):
        pairs = lookup_join(
            pairs,
            degrees.selectExpr(f"id AS {endpoint}", f"neighbors AS {endpoint}_degree"),
            endpoint,
        )
    oriented_edges = materialize(
        pairs.selectExpr(
            "IF(a_degree <= b_degree, a, b) AS low",
            "IF(a_degree <= b_degree, b, a) AS high",
            "greatest(a_degree, b_degree) AS degree",
        )
    )
    successors = oriented_edges.groupBy("low").agg(
        F.expr("sort_array(collect_list((degree, high))).high AS ahead")
    )
    candidates = (
        successors.selectExpr("low", "ahead", "posexplode(ahead) AS (place, high)")
        .filter("place + 1 < size(ahead)")
        .selectExpr("low", "high", "slice(ahead, place + 2, size(ahead)) AS ahead")
    )
    triangle_nodes = (
        lookup_join(
            candidates, successors.selectExpr("low AS high", "ahead AS beyond"), "high"
        )
        .selectExpr("low", "high", "explode(array_intersect(ahead, beyond)) AS third")
        .selectExpr("explode(array(low, high, third)) AS id")
    )
    return triangle_nodes.groupBy("id").agg(F.count("*").alias("triangles"))
