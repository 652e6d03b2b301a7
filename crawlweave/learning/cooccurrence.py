"""Term co-occurrence matrix, stored as a table of compressed tiles.

A corpus produces several times more matrix cells than it has tokens. Shuffling one row per cell
would exhaust disk space, so cells are packed into tiles at a few bytes each. A *stripe* is a column
block whose tiles share the same context terms. Multiplication emits one partial vector per term
and stripe rather than one per cell.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.operators.search.index import tokenize_fields
from crawlweave.plans.frames import compute_partition_count, union_all
from crawlweave.plans.lineage import materialize, materialize_measured

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of token pairs aggregated per tile, and counted at a time by each task.
TILE_PAIRS = 4_000_000
# Approximate maximum number of terms per stripe. A task holds one stripe's vectors in memory.
STRIPE_TERMS = 1_000_000
_MIN_STRIPES = 4
_TILES_PER_TASK = 4
_FIELDS_PER_SLICE = 128

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True, eq=False)
class Cooccurrences:
    """Symmetric matrix of co-occurrence counts for pairs of distinct terms.

    Attributes:
        terms: Each ``term`` with its row sum, ``uses``.
        tiles: The serialized ``cells`` and ``stripe`` of each tile.
        pairs: The sum of all counts in the matrix.
        stripes: The number of stripes.
    """

    terms: DataFrame
    tiles: DataFrame
    pairs: int
    stripes: int

    @classmethod
    def count(cls, pages: DataFrame, window: int) -> Cooccurrences:
        """Count co-occurrences of terms at most ``window`` tokens apart within a field."""
        fields = tokenize_fields(pages)
        pairs = (
            fields.selectExpr("tokens", "posexplode_outer(tokens) AS (place, word)")
            .selectExpr("word", f"explode(slice(tokens, place + 2, {window})) AS other")
            .filter("word != other")
            .selectExpr("stack(2, word, other, other, word) AS (term, context)")
        )
        terms, metrics = materialize_measured(
            pairs.groupBy("term").agg(F.count("*").alias("uses")),
            terms=F.count("*"),
            pairs=F.expr("coalesce(sum(uses), 0)"),
        )
        stripes = max(_MIN_STRIPES, ceil(metrics["terms"] / STRIPE_TERMS))
        bands = max(1, ceil(metrics["pairs"] / TILE_PAIRS / stripes))
        partial_tiles = fields.selectExpr(
            "tokens", "transform(tokens, t -> hash(t)) hashes"
        ).mapInArrow(
            partial(_count_partial_tiles, window=window, bands=bands, stripes=stripes),
            "tile bigint, cells binary",
        )
        first_tile = f"pmod(hash(term), {bands}L) * {stripes}"
        row_sums = terms.selectExpr(
            "*",
            f"explode(sequence({first_tile}, {first_tile} + {stripes - 1})) AS tile",
        )
        num_partitions = compute_partition_count(
            pages.sparkSession, bands * stripes, _TILES_PER_TASK
        )
        partial_tiles, row_sums = (
            df.repartition(num_partitions, "tile").groupBy("tile")
            for df in (partial_tiles, row_sums)
        )
        tiles = partial_tiles.cogroup(row_sums).applyInArrow(
            _merge_partial_tiles, "tile bigint, cells binary"
        )
        tiles = materialize(
            tiles.selectExpr(f"int(tile % {stripes}) AS stripe", "cells")
        )
        return cls(terms, tiles, metrics["pairs"], stripes)

    def times(self, vectors: DataFrame, dimensions: int) -> DataFrame:
        """Multiply the weighted matrix by ``vectors`` (``term``, ``uses``, ``vector``).

        A cell's weight is the square root of its local mutual information if positive, else zero.
        """
        striped_vectors = vectors.selectExpr(
            "*", f"pmod(hash(term), {self.stripes}) AS stripe"
        )
        partial_products = (
            union_all([striped_vectors, self.tiles])
            .repartitionById(self.stripes, "stripe")
            .sortWithinPartitions(F.isnotnull("cells"))
            .mapInArrow(
                partial(_multiply_stripe, pairs=self.pairs, dimensions=dimensions),
                "term string, uses bigint, vector array<double>",
            )
        )
        sums = ", ".join(f"sum(vector[{dim}])" for dim in range(dimensions))
        return partial_products.groupBy("term", "uses").agg(
            F.expr(f"array({sums}) AS vector")
        )


def _count_partial_tiles(
    batches: Batches, window: int, bands: int, stripes: int
) -> Batches:
    """Count a partition's pairs in chunks of about ``TILE_PAIRS``, yielding partial tiles."""
    step = _FIELDS_PER_SLICE
    slices = (
        batch.slice(offset, step)
        for batch in batches
        for offset in range(0, len(batch), step)
    )
    for first_slice in slices:
        buffered = [first_slice]
        num_tokens = len(first_slice["hashes"].flatten())
        while (
            2 * window * num_tokens < TILE_PAIRS
            and (next_slice := next(slices, None)) is not None
        ):
            buffered.append(next_slice)
            num_tokens += len(next_slice["hashes"].flatten())
        fields = pa.concat_batches(buffered)
        encoded = fields["tokens"].flatten().dictionary_encode()
        vocab = encoded.dictionary
        token_ids = encoded.indices.to_numpy().astype(np.int64)
        hashes = np.empty(len(vocab), np.int64)
        hashes[token_ids] = fields["hashes"].flatten().to_numpy()
        field_ids = pc.list_parent_indices(fields["tokens"]).to_numpy()
        terms, contexts, counts = _count_pairs(token_ids, field_ids, window)
        tile_ids = hashes[terms] % bands * stripes + hashes[contexts] % stripes
        order = np.argsort(tile_ids, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(np.diff(tile_ids[order], prepend=-1))
        )[1:]:
            cells = [
                vocab.take(terms[indices]),
                vocab.take(contexts[indices]),
                counts[indices],
            ]
            packed = _serialize_cells(pa.table(cells, ["term", "context", "count"]))
            yield pa.record_batch({"tile": tile_ids[indices[:1]], "cells": [packed]})


def _count_pairs(
    token_ids: np.ndarray, field_ids: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return both ids and the count of each ordered pair of distinct terms co-occurring in a field."""
    keys = []
    for offset in range(1, window + 1):
        is_pair = (field_ids[offset:] == field_ids[:-offset]) & (
            token_ids[offset:] != token_ids[:-offset]
        )
        left = token_ids[:-offset][is_pair]
        right = token_ids[offset:][is_pair]
        keys += [left << 32 | right, right << 32 | left]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return *np.divmod(keys, 2**32), counts


def _merge_partial_tiles(pieces: pa.Table, terms: pa.Table) -> pa.Table:
    """Merge partial tiles into one tile and attach the term's row sum (``uses``) to each cell."""
    if not pieces.num_rows:
        return pieces
    cells = _sum_cell_counts(pa.concat_tables(map(_deserialize_cells, pieces["cells"])))
    row_sums = terms["uses"].take(pc.index_in(cells["term"], terms["term"]))
    packed = _serialize_cells(cells.append_column("uses", row_sums))
    return pa.table({"tile": pieces["tile"][:1], "cells": [packed]})


def _multiply_stripe(batches: Batches, pairs: int, dimensions: int) -> Batches:
    """Buffer a stripe's vectors, then multiply each tile by them. Vectors must precede tiles."""
    buffered, components = [], None
    for batch in batches:
        if components is None:
            buffered.append(batch.select(["term", "uses", "vector"]).drop_null())
        for packed in batch["cells"].drop_null():
            if components is None:
                contexts = pa.Table.from_batches(buffered)
                buffered = None
                components = (
                    pc.list_flatten(contexts["vector"])
                    .to_numpy()
                    .reshape(-1, dimensions)
                )
                contexts = contexts.drop_columns("vector").combine_chunks()
                components = np.ascontiguousarray(components.T)
            yield from _tile_product(
                _deserialize_cells(packed), contexts, components, pairs
            ).to_batches()


def _tile_product(
    cells: pa.Table, contexts: pa.Table, components: np.ndarray, pairs: int
) -> pa.Table:
    cells = cells.append_column(
        "slot", pc.index_in(cells["context"], contexts["term"])
    ).drop_null()
    counts, row_sums, context_idx = (
        cells[name].to_numpy() for name in ("count", "uses", "slot")
    )
    local_mi = counts * np.log(
        float(pairs) * counts / row_sums / contexts["uses"].to_numpy()[context_idx]
    )
    is_positive = local_mi > 0
    terms = cells.select(["term", "uses"]).filter(pa.array(is_positive))
    weights, context_idx = np.sqrt(local_mi[is_positive]), context_idx[
        is_positive
    ].astype(np.intp)
    row_starts = np.flatnonzero(np.diff(_dictionary_encode(terms["term"]), prepend=-1))
    sums = np.column_stack(
        [
            np.add.reduceat(weights * component[context_idx], row_starts)
            for component in components
        ]
    )
    vectors = pa.ListArray.from_arrays(
        np.arange(len(row_starts) + 1) * len(components), sums.ravel()
    )
    return terms.take(row_starts).append_column("vector", vectors)


def _sum_cell_counts(cells: pa.Table) -> pa.Table:
    """Sum ``count`` by (``term``, ``context``) and sort so each term's rows are contiguous."""
    keys = ["term", "context"]
    sums = cells.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns([*keys, "count"]).take(
        np.argsort(_dictionary_encode(sums["term"]))
    )


def _dictionary_encode(terms: pa.ChunkedArray) -> np.ndarray:
    return terms.combine_chunks().dictionary_encode().indices.to_numpy()


def _serialize_cells(cells: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        cells, sink, compression="zstd", write_statistics=False, store_schema=False
    )
    return sink.getvalue().to_pybytes()


def _deserialize_cells(packed: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(use_threads=False)
