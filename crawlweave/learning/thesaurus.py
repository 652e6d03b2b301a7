"""Learn term embeddings by factorizing the full co-occurrence matrix, and find related terms.

Two terms are related if their vectors have high cosine similarity, even if they never share a
page. The matrix and the vectors are distributed, so neither has to fit in one machine's memory.
"""

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.learning.cooccurrence import Batches, Cooccurrences
from crawlweave.operators.search.scoring import SCORE_DECIMALS
from crawlweave.plans.frames import compute_partition_count
from crawlweave.plans.lineage import materialize, write_table
from crawlweave.plans.ordering import top_k_per_group
from crawlweave.plans.skew import lookup_join

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger buckets are split into tiles of about this many query terms by this many candidates.
TILE_TERMS = 16_384
# Approximate number of vectors per task, and of similarity scores a task holds in memory at once.
_VECTORS_PER_TASK = 1_000_000
_SCORE_BATCH_SIZE = 250_000


def learn_vectors(
    pages: DataFrame,
    path: str,
    window: int = 2,
    dimensions: int = 24,
    iterations: int = 4,
) -> DataFrame:
    """Learn a unit ``vector`` for each ``term`` that co-occurs with another above chance level.

    The matrix holds the square root of each pair's local mutual information. Randomized subspace
    iteration (Halko, Martinsson and Tropp) finds its dominant subspace. Only the ``dimensions`` by
    ``dimensions`` Gram matrix is collected to the driver.

    Args:
        pages: Input pages, all of which are read in full.
        path: New directory to which the vectors are written as Parquet.
        window: Maximum distance, in tokens, between co-occurring terms.
        dimensions: Number of embedding dimensions.
        iterations: Number of times the vectors are multiplied by the matrix.
    """
    matrix = Cooccurrences.count(pages, window)
    axes = range(dimensions)
    init_sql = (
        f"transform(sequence(1, {dimensions}), axis -> xxhash64(term, axis) / 9.3e18)"
    )
    basis = matrix.terms.withColumn("vector", F.expr(init_sql))
    for remaining in reversed(range(iterations)):
        vectors = materialize(matrix.times(basis, dimensions))
        if remaining:
            basis = _orthonormalize(vectors, dimensions)
    norms = vectors.selectExpr(
        "*", f"sqrt({_dot_product_sql('vector', 'vector', dimensions)}) AS length"
    )
    scaled_sql = ", ".join(f"vector[{axis}] / length" for axis in axes)
    unit_vectors = norms.filter("length > 0").selectExpr(
        "term", f"array({scaled_sql}) AS vector"
    )
    return write_table(unit_vectors, path)


def related_terms(
    vectors: DataFrame,
    terms: DataFrame,
    k: int = 5,
    tables: int = 24,
    bucket_size: int = 64,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbors of each distinct ``term`` by cosine ``similarity``.

    Uses random-hyperplane LSH with ``tables`` hash tables and about ``bucket_size`` terms per
    bucket. A term is compared with all terms that share a bucket with it, so closer neighbors are
    more likely to be found. Terms without a vector are skipped. Terms that no hyperplane separates
    form a skewed bucket, whose query-candidate pairs are split across tasks. Only a term's top
    ``k`` pairs per bucket or tile are emitted as rows.
    """
    count, dimensions = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    bits = max(math.ceil(math.log2(max(count, 1) / bucket_size)), 0)
    planes = np.random.default_rng(1).normal(
        size=(tables if bits else 1, bits, dimensions)
    )
    query_terms = terms.selectExpr("term", "true AS searched").distinct()
    flagged = vectors.join(query_terms, "term", "left")
    hashed = materialize(
        flagged.selectExpr(
            "term", "vector", "searched IS NOT NULL AS searched"
        ).mapInArrow(
            partial(_add_lsh_buckets, planes=planes),
            "term string, vector array<double>, searched boolean, buckets array<bigint>",
        )
    )
    # Most tiles are tiny, so score them in batches.
    spark = vectors.sparkSession
    num_rows = count * len(planes)
    batch_key = f"pmod(xxhash64(bucket, tile), {compute_partition_count(spark, num_rows, TILE_TERMS)}) AS lot"
    candidates = (
        _assign_tiles(
            hashed.selectExpr("* EXCEPT (buckets)", "explode(buckets) AS bucket")
        )
        .selectExpr("*", batch_key)
        .repartition(compute_partition_count(spark, num_rows, _VECTORS_PER_TASK), "lot")
        .groupBy("lot")
        .applyInArrow(
            lambda rows: _top_k_per_tile(rows, k),
            "term string, related_term string, similarity double",
        )
    )
    top_k = top_k_per_group(
        candidates.distinct(), ["term"], [F.desc("similarity"), "related_term"], k
    )
    return top_k.select("term", "position", "related_term", "similarity")


def _add_lsh_buckets(batches: Batches, planes: np.ndarray) -> Batches:
    """Add one bucket id per hash table, built from the table index and hyperplane sign bits."""
    tables, bits, dimensions = planes.shape
    for batch in batches:
        matrix = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
        sign_bits = np.einsum("vd,tbd->vtb", matrix, planes) > 0
        buckets = sign_bits @ (1 << np.arange(bits)) + (np.arange(tables) << bits)
        offsets = np.arange(len(batch) + 1) * tables
        yield batch.append_column(
            "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
        )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate bucket members to their tiles as queries (``asks``) or candidates (``offered``)."""
    grids = members.groupBy("bucket").agg(
        F.expr(f"greatest(ceil(count_if(searched) / {TILE_TERMS}), 1) AS height"),
        F.expr(f"ceil(count(*) / {TILE_TERMS}) AS width"),
    )
    col_tiles = "sequence(x, x + (height - 1) * width, width)"
    row_tiles = "IF(searched, sequence(y * width, (y + 1) * width - 1), array())"
    return (
        lookup_join(members, materialize(grids.filter("width > 1")), "bucket", "left")
        .fillna(1, ["height", "width"])
        .selectExpr(
            "*", "pmod(hash(term), height) AS y", "pmod(xxhash64(term), width) AS x"
        )
        .selectExpr(
            "*",
            f"explode(IF(width = 1, array(0L), array_union({col_tiles}, {row_tiles}))) tile",
        )
        .selectExpr(
            "*",
            "searched AND tile DIV width = y AS asks",
            "tile % width = x AS offered",
        )
        .select("bucket", "tile", "term", "vector", "asks", "offered")
    )


def _top_k_per_tile(rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates with positive cosine similarity per query term and tile."""
    rows = rows.sort_by([(name, "ascending") for name in ("bucket", "tile", "term")])
    matrix = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
    bucket, tile, is_query, is_candidate = (
        rows[name].to_numpy() for name in ("bucket", "tile", "asks", "offered")
    )
    scale = 10.0**SCORE_DECIMALS
    matches = [np.empty((3, 0), np.int64)]
    for indices in np.split(
        np.arange(len(rows)), np.flatnonzero(np.diff(bucket) | np.diff(tile)) + 1
    ):
        queries = indices[is_query[indices]]
        candidates = indices[is_candidate[indices]][::-1]
        if not (size := len(candidates)):
            continue
        columns = matrix[candidates].T
        batch_size = math.ceil(_SCORE_BATCH_SIZE / size)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            # A single integer sort key orders pairs by rounded similarity and breaks ties by term.
            sort_keys = np.rint(matrix[batch] @ columns * scale) * size + np.arange(
                size
            )
            sort_keys[batch[:, None] == candidates] = 0
            top_keys = np.partition(sort_keys, -min(k, size))[:, -k:].astype(np.int64)
            is_positive = top_keys >= size
            scores, positions = np.divmod(top_keys[is_positive], size)
            matches.append(
                [batch.repeat(is_positive.sum(axis=1)), candidates[positions], scores]
            )
    terms, related, scores = np.hstack(matches)
    columns = [rows["term"].take(terms), rows["term"].take(related), scores / scale]
    return pa.table(columns, ["term", "related_term", "similarity"])


def _orthonormalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Orthonormalize the columns, preserving their span and zeroing directions beyond the rank."""
    gram_rows = (
        vectors.selectExpr("vector", "posexplode(vector) AS (axis, value)")
        .groupBy("axis")
        .agg(*(F.expr(f"sum(value * vector[{axis}])") for axis in range(dimensions)))
        .collect()
    )
    if not gram_rows:
        return vectors
    eigvals, eigvecs = np.linalg.eigh([row[1:] for row in sorted(gram_rows)])
    is_nonzero = eigvals > 1e-12 * eigvals.max()
    whitening = (
        eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero]) @ eigvecs[:, is_nonzero].T
    )
    whitened_sql = f"transform({_array_literal_sql(whitening)}, row -> {_dot_product_sql('vector', 'row', dimensions)})"
    return vectors.withColumn("vector", F.expr(whitened_sql))


def _dot_product_sql(left: str, right: str, dimensions: int) -> str:
    return " + ".join(f"{left}[{axis}] * {right}[{axis}]" for axis in range(dimensions))


def _array_literal_sql(values: np.ndarray) -> str:
    return f"from_json('{values.tolist()}', '{'array<' * values.ndim}double{'>' * values.ndim}')"
