"""A long-running service that merges batches as they arrive and refreshes ranks periodically."""

import logging
import threading
import time

from pyspark.sql import DataFrame

from crawlweave.jobs.ingest import ingest_batches
from crawlweave.jobs.ranking import refresh_ranks
from crawlweave.operators.graph.pagerank import RankSettings
from crawlweave.plans.lineage import scratch_scope
from crawlweave.sources.snapshots import Snapshot
from crawlweave.sources.store import Store
from crawlweave.streaming.deliveries import start_stream

log = logging.getLogger(__name__)

# Delay between rank refreshes, in seconds.
RANK_INTERVAL = 10_800
_STOP_CHECK_SECONDS = 1


def merge_delivery(snapshot: Snapshot, batches: DataFrame) -> Store:
    """Merge a micro-batch into the affected store partitions and update the index, if any."""
    return ingest_batches(Store(snapshot.partitioned()), batches)


class CrawlService:
    """Updates a store from a stream of batches. Merges and rank refreshes never run concurrently.

    Args:
        batches: A streaming DataFrame of crawl batches.
        store_path: Path to the store, which is created if it does not exist.
        rank_interval: Seconds from startup or the last rank refresh until the next refresh.
        settings: PageRank settings.
        poll_seconds: The trigger interval. If omitted, the service stops after merging the batches
            available at startup.
    """

    def __init__(
        self,
        batches: DataFrame,
        store_path: str,
        rank_interval: float = RANK_INTERVAL,
        settings: RankSettings = RankSettings(),
        poll_seconds: float | None = None,
    ):
        self._batches = batches
        self._store_path = store_path
        self._rank_interval = rank_interval
        self._settings = settings
        self._poll_seconds = poll_seconds
        self._turn = threading.Lock()
        self._stopping = threading.Event()

    def run(self) -> Store:
        """Run until the input ends or ``stop`` is called, then return the latest store version.

        Ranks are refreshed one last time when the input ends. Errors from that refresh propagate,
        since it will not be retried.
        """
        self._open()
        query = start_stream(
            self._batches, self._store_path, "batches", self._merge, self._poll_seconds
        )
        try:
            next_refresh_at = time.monotonic() + self._rank_interval
            while not self._stopping.is_set():
                if query.awaitTermination(
                    min(self._rank_interval, _STOP_CHECK_SECONDS)
                ):
                    self._rank()
                    break
                if time.monotonic() >= next_refresh_at:
                    self._rank_or_carry_on()
                    next_refresh_at = time.monotonic() + self._rank_interval
        finally:
            query.stop()
        with self._turn:
            return self._open()

    def stop(self) -> None:
        """Signal ``run`` to return. An interrupted merge is replayed on the next start."""
        self._stopping.set()

    def _open(self) -> Store:
        return Store.open(self._batches.sparkSession, self._store_path)

    def _merge(self, _snapshot: Snapshot, batches: DataFrame) -> None:
        with self._turn:
            merge_delivery(self._open().snapshot, batches)

    def _rank(self) -> None:
        with self._turn, scratch_scope(self._batches.sparkSession):
            refresh_ranks(self._open(), self._settings)

    def _rank_or_carry_on(self) -> None:
        try:
            self._rank()
        except Exception:
            log.exception(
                "The ranks were not refreshed; the old ones stay until the next try."
            )
