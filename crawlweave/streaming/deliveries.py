"""Run streaming queries that apply each micro-batch to a directory of tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crawlweave.plans.lineage import scratch_scope
from crawlweave.plans.sessions import bind_to_session
from crawlweave.sources.snapshots import ConcurrentWriteError, Snapshot

log = logging.getLogger(__name__)

MicroBatchHandler = Callable[[Snapshot, DataFrame], object]
# Maximum attempts per micro-batch on write conflicts with other jobs in the same directory.
MAX_ATTEMPTS = 10


def start_stream(
    stream: DataFrame,
    path: str,
    name: str,
    handler: MicroBatchHandler,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with the latest snapshot and each micro-batch.

    Args:
        stream: A streaming DataFrame.
        path: The table directory. Also holds the checkpoint that the query resumes from.
        name: Distinguishes this stream from others writing to the same directory.
        handler: Applies and publishes a micro-batch. The last one may be replayed after a restart.
        poll_seconds: The trigger interval. If omitted, the query stops after processing the input
            available at startup.
    """

    def process_batch(micro_batch: DataFrame, _epoch_id: int) -> None:
        # foreachBatch runs in a cloned session, which plans queries differently.
        _apply_with_retry(
            handler, path, bind_to_session(micro_batch, stream.sparkSession)
        )

    writer = stream.writeStream.foreachBatch(process_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    return writer.option("checkpointLocation", f"{path}/_streams/{name}").start()


def process_available(
    stream: DataFrame, path: str, name: str, handler: MicroBatchHandler
) -> Snapshot:
    """Run ``start_stream`` on the currently available input and return the resulting snapshot."""
    start_stream(stream, path, name, handler).awaitTermination()
    return Snapshot.latest(stream.sparkSession, path)


def _apply_with_retry(
    handler: MicroBatchHandler, path: str, micro_batch: DataFrame
) -> None:
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            with scratch_scope(micro_batch.sparkSession):
                handler(Snapshot.latest(micro_batch.sparkSession, path), micro_batch)
            return
        except ConcurrentWriteError:
            if attempt == MAX_ATTEMPTS:
                raise
            log.info(
                "Another job published to %s first; applying the delivery again.", path
            )
