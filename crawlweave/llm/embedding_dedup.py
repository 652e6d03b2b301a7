"""Group near-duplicate embeddings using dual-tree traversal of a cover tree.

The upper levels of the tree are stored as DataFrames. Nodes are split at half their scale until
each is a cell (a node small enough for one task), and node pairs are expanded level by level with
joins. A pair is pruned if its covering radii put it entirely beyond the distance threshold. A pair
entirely within the threshold is counted in bulk, so a large group of near-duplicates has linear
cost. The remaining cell pairs are resolved within tasks, using each cell's local tree. The result
is exact.

Pruning effectiveness depends on the data: no metric tree can separate vectors that are uniformly
distributed over many dimensions, and in that case most cell pairs must be compared.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.llm.clusters import connected_components, union_components
from crawlweave.llm.cover_tree import (
    FINEST_SCALE,
    NODE_DTYPE,
    DISTANCE_TOLERANCE,
    CoverTree,
    DualTraversal,
    greedy_net,
    build_cover_tree,
    cosine_to_distance,
    covering_scale,
    l2_normalize,
)
from crawlweave.llm.workers import (
    BLOCK_COMPONENTS,
    lengths_to_offsets,
    to_padded_matrix,
    concat_ranges,
    ship_library,
)
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import (
    materialize,
    materialize_measured,
    new_scratch_path,
    scratch_scope,
    write_table,
)
from crawlweave.plans.ordering import top_k_per_group
from crawlweave.plans.skew import lookup_join

CELL_POINTS = 16_384
# SQL predicate that checks all embedding components are finite. Null for a null embedding.
IS_FINITE_SQL = "forall(embedding, x -> abs(double(x)) < double('inf'))"

_MAX_CHILDREN = 16
_CENTRE_SAMPLE_SIZE = 256
_DISTANCE_SQL = """sqrt(aggregate(
    zip_with({}, {}, (x, y) -> coalesce(x, 0D) - coalesce(y, 0D)), 0D, (sum, d) -> sum + d * d))"""
_CELL_SCHEMA = """node long, key long, vec_id long, weight long, vector array<double>, slot long,
    centred array<struct<number long, start int, end int, first_child int, children int,
    radius double>>"""


def embedding_duplicate_groups(
    embeddings: DataFrame, min_cosine: float = 0.95, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at
    least ``min_cosine``. ``component_id`` is the smallest id in the connected component, and that
    id is marked as kept. Other columns are ignored. A row has no links if its id is null or its
    vector is null, zero or contains a null or non-finite value. Shorter vectors are zero-padded.
    Duplicate rows are linked to each other, and rows with the same id share a component.
    """
    if not -1 < min_cosine <= 0.999999:
        raise ValueError("min_cosine must lie above -1 and not above 0.999999.")
    spark = embeddings.sparkSession
    ship_library(spark)
    result_path = new_scratch_path(spark, "groups")
    with scratch_scope(spark):
        vectors, stats = materialize_measured(
            _rescale_vectors(embeddings), width=F.max(F.array_size("vector"))
        )
        task_capacity = BLOCK_COMPONENTS // (stats["width"] or 1) + 1
        tree = _build_upper_levels(vectors.dropna(), min(cell_points, task_capacity))
        linked, undecided = _traverse_upper_levels(tree, cosine_to_distance(min_cosine))
        matches = materialize(
            _node_level_matches(tree, linked).unionByName(
                _cell_matches(tree, undecided, min_cosine)
            )
        )

        degrees = matches.groupBy("key").agg(F.expr("sum(links) - 1 AS n_links"))
        vector_degrees = tree.points.join(
            degrees.filter("n_links > 0"), "key"
        ).selectExpr("vector", "vec_id AS partner", "n_links")
        row_degrees = materialize(
            lookup_join(vectors, vector_degrees, "vector", "left").drop("vector")
        )
        edges = union_all([matches, row_degrees]).selectExpr(
            "vec_id AS source", "partner AS destination"
        )
        components = connected_components(edges.distinct()).withColumnRenamed(
            "id", "vec_id"
        )
        groups = lookup_join(row_degrees, components, "vec_id", "left").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
            "coalesce(component_id = vec_id, true) AS kept",
        )
        return write_table(groups, result_path)


@dataclass(frozen=True)
class _UpperLevels:
    """The distributed levels of the cover tree, from the root down to the cells.

    Attributes:
        points: The distinct vectors, each with its cell as ``node`` and its ``path`` from the root.
        nodes: ``node``, ``parent``, ``centre``, ``radius``, ``weight`` (input row count), ``first``
            (smallest id) and ``is_cell``. The root is node 0, centred on the origin.
        depth: The number of levels below the root.
    """

    points: DataFrame
    nodes: DataFrame
    depth: int


def _rescale_vectors(embeddings: DataFrame) -> DataFrame:
    """Divide each valid ``vector`` by a power of two, which is exact and prevents overflow."""
    max_abs = "array_max(transform(embedding, x -> abs(double(x))))"
    divisor = f"pow(2, least(floor(log2({max_abs})), 1023))"
    scaled = f"zip_with(embedding, array_repeat({divisor}, size(embedding)), (x, by) -> x / by)"
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"if(vec_id IS NOT NULL AND {IS_FINITE_SQL} AND {max_abs} > 0, {scaled}, NULL) AS vector",
    )


def _build_upper_levels(vectors: DataFrame, cell_points: int) -> _UpperLevels:
    root_columns = ["0L AS node", "array(0L) AS path", "1D AS distance"]
    points = materialize(
        vectors.groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"))
        .selectExpr("*", "monotonically_increasing_id() AS key", *root_columns)
    )
    centres = vectors.sparkSession.range(1).selectExpr(
        "id AS node",
        "bigint(NULL) AS parent",
        "cast(array() AS array<double>) AS centre",
    )
    levels, assigned_points = [], []
    for depth in count():
        summaries = points.groupBy("node").agg(
            F.max("distance").alias("radius"),
            F.sum("weight").alias("weight"),
            F.min("vec_id").alias("first"),
            F.expr(f"count(*) <= {cell_points} AS is_cell"),
            F.expr(
                f"least(ceil(1.5D * count(*) / {cell_points}), {_MAX_CHILDREN}) AS children"
            ),
        )
        nodes, stats = materialize_measured(
            summaries.join(centres, "node"), crowded=F.expr("count_if(NOT is_cell)")
        )
        levels.append(nodes)
        if not stats["crowded"]:
            return _UpperLevels(
                union_all([*assigned_points, points]), union_all(levels), depth
            )
        assigned_points.append(
            lookup_join(points, nodes.filter("is_cell"), "node", "semi")
        )
        points, centres = _split_oversized_nodes(
            points, nodes.filter("NOT is_cell").select("node", "children")
        )


def _split_oversized_nodes(
    points: DataFrame, oversized: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reassign points in ``oversized`` nodes to the nearest child; return the points and children.

    Centres are chosen from a sample, but radii are computed over all points, so the bounds hold.
    Outliers beyond the sample's scale go to a separate child to avoid inflating the other radii.
    """
    sample_order = [
        F.expr(f"distance > {DISTANCE_TOLERANCE}"),
        F.xxhash64("vector", "node"),
    ]
    sample = top_k_per_group(points, ["node"], sample_order, _CENTRE_SAMPLE_SIZE).join(
        oversized, "node"
    )
    nets = materialize(
        sample.groupBy("node").applyInArrow(
            _choose_centres, "node long, scale double, centres array<array<double>>"
        )
    )
    norm = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))"
    unit_vector = (
        f"zip_with(vector, array_repeat({norm}, size(vector)), (x, by) -> x / by)"
    )
    # Break ties between identical centres by hash to distribute the points evenly.
    candidates = f"""transform(array({unit_vector}), point -> transform(centres, (centre, child) ->
        struct({_DISTANCE_SQL.format("point", "centre")} AS distance,
            xxhash64(key, node, child) AS draw, child AS child)))[0]"""
    assignment = """if(array_min(choices).distance <= scale, array_min(choices),
        struct(choices[0].distance AS distance, 0L AS draw, size(choices) AS child))"""
    reassigned = (
        lookup_join(points, nets, "node")
        .withColumn("choices", F.expr(candidates))
        .withColumn("chosen", F.expr(assignment))
        .selectExpr(
            *("key", "vec_id", "weight", "vector", "chosen.distance"),
            "xxhash64(node, chosen.child) AS node",
            "array_append(path, xxhash64(node, chosen.child)) AS path",
        )
    )
    children = nets.selectExpr(
        "node AS parent",
        "posexplode(array_append(centres, centres[0])) AS (child, centre)",
    ).selectExpr("xxhash64(parent, child) AS node", "parent", "centre")
    return materialize(reassigned), children


def _choose_centres(sample: pa.Table) -> pa.Table:
    """Choose child centres from a greedy net of the sample at half its scale.

    Keep the node's own centre, followed by the centres with the most assigned points.
    """
    points = l2_normalize(to_padded_matrix(sample.sort_by("position")["vector"]))
    num_children = sample["children"][0].as_py()
    scale = covering_scale(np.linalg.norm(points - points[0], axis=1).max())
    while (
        scale > FINEST_SCALE
        and not (assignments := greedy_net(points, scale / 2)).any()
    ):
        scale /= 2
    centres = [0] * num_children
    if scale > FINEST_SCALE:
        other_centres, counts = np.unique(
            assignments[assignments > 0], return_counts=True
        )
        centres = [
            0,
            *other_centres[np.argsort(-counts, kind="stable")][: num_children - 1],
        ]
    node = sample["node"][:1]
    return pa.table(
        {"node": node, "scale": [scale], "centres": [points[centres].tolist()]}
    )


def _traverse_upper_levels(
    tree: _UpperLevels, max_distance: float
) -> tuple[DataFrame, DataFrame]:
    """Return the fully linked node pairs (``a``, ``b``) and the undecided cell pairs."""
    node_struct = F.struct("node", "centre", "radius", "weight", "first", "is_cell")
    # Treat a cell as its own child so that the other side of the pair can keep descending.
    children = tree.nodes.select(
        F.expr(
            "explode(array_compact(array(parent, if(is_cell, node, NULL)))) AS above"
        ),
        node_struct.alias("child"),
    )
    pairs = tree.nodes.filter("parent IS NULL").select(
        node_struct.alias("a"), node_struct.alias("b")
    )
    radius_sum = f"(a.radius + b.radius + {DISTANCE_TOLERANCE})"
    levels = []
    for _ in range(tree.depth + 1):
        candidates = (
            pairs.withColumn(
                "gap", F.expr(_DISTANCE_SQL.format("a.centre", "b.centre"))
            )
            .filter(f"gap - {radius_sum} <= {max_distance}D")
            .select(
                *(F.col(side).dropFields("centre").alias(side) for side in "ab"),
                F.expr(f"gap + {radius_sum} <= {max_distance}D AS linked"),
                F.expr("a.is_cell AND b.is_cell AS cells"),
            )
        )
        levels.append(materialize(candidates))
        pairs = levels[-1].filter("NOT linked AND NOT cells")
        pairs = pairs.selectExpr("a.node AS above_a", "b.node AS above_b")
        for side in "ab":
            pairs = lookup_join(
                pairs, children.toDF(f"above_{side}", side), f"above_{side}"
            )
        pairs = pairs.filter("above_a != above_b OR a.node <= b.node")
    visited = union_all(levels)
    return visited.filter("linked"), visited.filter("NOT linked AND cells")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as (``node``, ``other``); self-pairs appear once."""
    directed_pairs = (
        "array(struct(a.node AS node, b AS other), struct(b.node AS node, a AS other))"
    )
    return pairs.selectExpr(f"inline(array_distinct({directed_pairs}))")


def _node_level_matches(tree: _UpperLevels, linked: DataFrame) -> DataFrame:
    """Return the ``links`` count and a representative ``partner`` per point and linked ancestor.

    Rows with a null key are edges between the representatives of linked nodes.
    """
    totals = (
        _symmetrize_pairs(linked)
        .groupBy("node")
        .agg(F.sum("other.weight").alias("links"))
    )
    totals = totals.join(tree.nodes.selectExpr("node", "first AS partner"), "node")
    members = tree.points.select("key", "vec_id", F.explode("path").alias("node"))
    node_edges = linked.selectExpr("a.first AS vec_id", "b.first AS partner")
    return union_all([lookup_join(members, totals, "node").drop("node"), node_edges])


def _cell_matches(
    tree: _UpperLevels, undecided: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``links`` and ``partner`` per point and cell pair, building each cell's tree once."""
    cell_pairs = _symmetrize_pairs(undecided).selectExpr(
        "node", "least(node, other.node) AS low", "greatest(node, other.node) AS high"
    )
    cells = materialize(
        lookup_join(
            tree.points.drop("path", "distance"),
            cell_pairs.select("node").distinct(),
            "node",
        )
        .groupBy("node")
        .applyInArrow(_build_cell_tree, _CELL_SCHEMA)
    )
    return (
        lookup_join(cells, cell_pairs, "node")
        .groupBy("low", "high")
        .applyInArrow(
            lambda cell_pair: _traverse_cells(cell_pair, min_cosine),
            "key long, vec_id long, links long, partner long",
        )
    )


def _build_cell_tree(cell: pa.Table) -> pa.Table:
    """Build the cell's tree; return each point with its ``slot`` and nodes ``centred`` on it."""
    cell = cell.sort_by("key")
    order, nodes = build_cover_tree(to_padded_matrix(cell["vector"]))
    node_ids = np.argsort(nodes["start"], kind="stable")
    fields = pa.record_batch(
        {"number": node_ids} | {f: nodes[f][node_ids] for f in NODE_DTYPE.names}
    )
    offsets = pa.array(lengths_to_offsets(np.bincount(nodes["start"])), pa.int32())
    return (
        cell.take(order)
        .append_column("slot", pa.array(np.arange(len(cell))))
        .append_column(
            "centred", pa.ListArray.from_arrays(offsets, fields.to_struct_array())
        )
    )


def _deserialize_tree(
    vectors: np.ndarray, nodes_per_point: pa.ChunkedArray
) -> CoverTree:
    fields = pc.list_flatten(nodes_per_point).combine_chunks().sort(by="number")
    nodes = np.empty(len(fields), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = fields.field(name)
    return CoverTree(vectors, nodes)


def _traverse_cells(cell_pair: pa.Table, min_cosine: float) -> pa.Table:
    cell_pair = cell_pair.sort_by([("node", "ascending"), ("slot", "ascending")])
    vectors = to_padded_matrix(cell_pair["vector"])
    nodes_per_point = cell_pair["centred"]
    right_start = len(cell_pair) - 1 - cell_pair["slot"][-1].as_py()
    right = _deserialize_tree(vectors[right_start:], nodes_per_point[right_start:])
    left = (
        _deserialize_tree(vectors[:right_start], nodes_per_point[:right_start])
        if right_start
        else right
    )
    # Index the nodes of both trees together, as row ranges of the combined table.
    starts, ends = (
        np.append(left.nodes[f], right.nodes[f] + right_start) for f in ("start", "end")
    )
    cumulative_weights = lengths_to_offsets(cell_pair["weight"].to_numpy())
    weights = cumulative_weights[ends] - cumulative_weights[starts]

    node_links = np.zeros(len(starts), np.int64)
    roots = np.arange(len(cell_pair))
    for left_ids, right_ids in DualTraversal(left, right, min_cosine).linked_nodes():
        right_ids = right_ids + len(left.nodes)
        np.add.at(node_links, left_ids, weights[right_ids])
        np.add.at(
            node_links,
            right_ids,
            weights[left_ids] * (starts[left_ids] != starts[right_ids]),
        )
        union_components(roots, starts[left_ids], starts[right_ids])

    linked = np.flatnonzero(node_links)
    sizes = ends[linked] - starts[linked]
    members = concat_ranges(starts[linked], sizes)
    links = np.zeros(len(cell_pair), np.int64)
    np.add.at(links, members, np.repeat(node_links[linked], sizes))
    union_components(roots, members, np.repeat(starts[linked], sizes))
    ids = cell_pair["vec_id"]
    matches = {
        "key": cell_pair["key"],
        "vec_id": ids,
        "links": links,
        "partner": ids.take(roots),
    }
    return pa.table(matches).filter(links > 0)
