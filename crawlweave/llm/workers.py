"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from crawlweave.files import Folder
from crawlweave.plans.lineage import get_checkpoint_dir

# Target number of bytes or list elements per slice. A single large value can exceed it.
SLICE_SIZE = 1 << 20
# Maximum number of vector components in one task's block, regardless of vector dimension.
BLOCK_COMPONENTS = 1 << 22
MAX_VOCABULARY_BYTES = 64 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors as a zip file in the shared checkpoint directory.

    Does nothing if the library was imported from an archive, as ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId not in _shipped_app_ids and _PACKAGE_DIR.is_dir():
            folder = Folder(spark, get_checkpoint_dir(spark)).child_for_application(
                "library"
            )
            Folder(spark, folder).create_file(
                "crawlweave.zip", _build_library_archive()
            )
            sc.addPyFile(f"{folder}/crawlweave.zip")
            _shipped_app_ids.add(sc.applicationId)


def _build_library_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def broadcast_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None
) -> Broadcast:
    """Broadcast the bytes of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary.")
    return spark.sparkContext.broadcast(path.read_bytes())


def make_arrow_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one result per input string or list."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_slices(batch))

    ship_library(spark)
    return F.arrow_udf(apply_to_slices, result_type)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_SIZE``, never splitting a single string or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_SIZE
    )
    for start, count in zip(
        *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
    ):
        yield values.slice(start, count)
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_padded_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert numeric lists to matrix rows, right-padding shorter lists with zeros."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
