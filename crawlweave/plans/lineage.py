"""Lineage truncation on shared storage, so executor loss reruns one step instead of the whole job.

All data is written under the directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crawlweave.files import Folder

_scratch_roots: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        if checkpoint_dir is None:
            temp_dir = Folder(spark, Path(tempfile.gettempdir()).as_uri())
            checkpoint_dir = temp_dir.child_for_application("crawlweave")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is deleted when the application or ``scratch_scope`` ends."""
    return f"{_scope.get() or _get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running jobs.

    DataFrames backed by those tables become invalid, so publish results inside the block.
    """
    with Folder(spark, _get_scratch_root(spark)).child_for_block("scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_roots:
        _scratch_roots[checkpoint_dir] = Folder(
            spark, checkpoint_dir
        ).child_for_application("scratch")
    return _scratch_roots[checkpoint_dir]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store the result in a scratch table.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size
    statistics, so Spark broadcasts it only if it is small.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Collect ``aggregates`` as observed metrics during the next action on the returned DataFrame.

    Apply this immediately before the action: Spark deduplicates metrics from retried tasks only in
    the final stage.
    """
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_columns), observation


def materialize_measured(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """``materialize`` the rows and compute ``aggregates`` over them in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


def checkpoint(rows: DataFrame, eager: bool = True) -> DataFrame:
    """Create a reliable checkpoint. Iterative algorithms use this to preserve partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager)


def checkpoint_measured(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """``checkpoint`` the rows and compute ``aggregates`` over them in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return checkpoint(rows), observation.get
