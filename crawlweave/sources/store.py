"""The crawl store: a directory with the five core tables, side tables and an optional index."""

from __future__ import annotations

import copy
import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crawlweave.operators.search.index import SearchIndex
from crawlweave.schemas import STORE_TABLES
from crawlweave.sources import index_tables
from crawlweave.sources.snapshots import SnapshotDraft, Snapshot, Tables
from crawlweave.state import CrawlState


class Store:
    """An immutable, published version of a store. ``publish`` returns the next version."""

    def __init__(self, snapshot: Snapshot, deferred: bool = False):
        self.snapshot = snapshot
        self._deferred = deferred

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> Store:
        """Create a store that is persisted on first publish. Fail if ``path`` already has one."""
        snapshot = Snapshot.latest(spark, path)
        if snapshot.tables:
            raise FileExistsError(f"{path} already holds a store.")
        return cls(snapshot)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Store:
        """Open the latest version, keeping existing tables and creating missing ones as empty."""
        store = cls(Snapshot.latest(spark, path))
        missing = STORE_TABLES.keys() - store.snapshot.tables.keys()
        if not missing:
            return store
        return cls(
            store.snapshot.publish(
                {name: getattr(store.state, name) for name in missing}
            )
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Store:
        """Open the latest version. Fail if there is no store at ``path``."""
        snapshot = Snapshot.latest(spark, path)
        if not snapshot.tables:
            raise FileNotFoundError(f"{path} holds no store.")
        return cls(snapshot)

    @classmethod
    def attach(cls, spark: SparkSession, path: str, locations: dict[str, str]) -> Store:
        """Create a store from external Parquet tables without copying them.

        The source files are never modified: new versions of a table are written to the store.
        """
        draft = cls.new(spark, path).snapshot.draft()
        for name, location in locations.items():
            draft.attach(name, location, STORE_TABLES[name].schema)
        return cls(draft.publish())

    @cached_property
    def state(self) -> CrawlState:
        tables = {
            name: self.snapshot.read(name, spec.schema)
            for name, spec in STORE_TABLES.items()
        }
        return CrawlState(**tables, last_id=self.snapshot.properties.get("last_id"))

    @cached_property
    def index(self) -> SearchIndex | None:
        """The search index for this version's pages, if one was built."""
        return index_tables.read_index(self.snapshot) if self.is_indexed else None

    @property
    def is_indexed(self) -> bool:
        return index_tables.has_index(self.snapshot)

    @property
    def is_partitioned(self) -> bool:
        return "parts" in self.snapshot.properties

    def noting(self, **properties) -> Store:
        """Return a copy with ``properties`` staged for the next ``publish``."""
        updated = copy.copy(self)
        updated.snapshot = dataclasses.replace(
            self.snapshot, properties=self.snapshot.properties | properties
        )
        return updated

    def narrowed(self, keys: Tables) -> Store:
        """Return a copy pruned to the partitions containing ``keys``; see ``Snapshot.narrowed``."""
        scoped = copy.copy(self)
        scoped.snapshot = self.snapshot.narrowed(keys)
        if keys.keys().isdisjoint(STORE_TABLES):
            return scoped
        return Store(scoped.snapshot, self._deferred).noting(
            last_id=self.state.highest_id()
        )

    def begin(self) -> Store:
        """Begin a transaction: return a copy that stages published changes until ``commit``."""
        return Store(self.snapshot, deferred=True)

    def commit(self) -> Store:
        """Publish all changes since ``begin`` as one version."""
        return Store(self.snapshot.draft().publish())

    def rebuild_index(self, places: bool = False) -> Store:
        """Rebuild and publish the index. Phrase queries require term positions (``places``)."""
        draft = self.snapshot.draft()
        index_tables.write_index(draft, self.state.pages, places)
        return self._after(draft)

    def bucket_pages(self, num_buckets: int) -> Store:
        """Bucket the pages by ID in all subsequent versions; aim for about 1 GB per bucket.

        Pages account for nearly all of a store's size. Once they are bucketed, merges and deletes
        do not shuffle them, even when there are too many changed IDs to broadcast.
        """
        draft = self.snapshot.draft()
        draft.bucket("pages", "url_id", num_buckets)
        return self._after(draft)

    def publish(
        self,
        state: CrawlState,
        *,
        changed_pages: DataFrame | None = None,
        replace: Tables | None = None,
        append: Tables | None = None,
    ) -> Store:
        """Atomically publish ``state`` and its side tables.

        Tables whose DataFrame is the same object as in this version are not rewritten. The ID
        high-water mark is preserved, and any index is synced with the pages in the same commit.

        Args:
            state: The five core tables.
            changed_pages: The ``url_id`` of every changed page. If omitted, any index is fully
                rebuilt whenever the pages table changes.
            replace: Side tables to replace.
            append: Rows to append to side tables.
        """
        current = self.state.tables()
        changed = {
            name: table.select(*STORE_TABLES[name].columns)
            for name, table in state.tables().items()
            if table is not current[name]
        }
        draft = self.snapshot.draft()
        draft.write_all(changed | (replace or {}), append)
        if "urls" in changed:
            draft.properties["last_id"] = self._last_id_after(state, draft)
        if "pages" in changed and self.is_indexed:
            if changed_pages is None:
                index_tables.write_index(draft, draft.preview().read("pages"))
            else:
                scoped_preview = dataclasses.replace(
                    draft.preview(), scopes=self.snapshot.scopes
                )
                old_pages = self.state.pages
                new_pages = scoped_preview.read("pages")
                index_tables.update_index(draft, old_pages, new_pages, changed_pages)
        return self._after(draft)

    def _last_id_after(self, state: CrawlState, draft: SnapshotDraft) -> int:
        """Return the highest ID ever assigned, scanning URLs only if ``state.last_id`` is unset."""
        if state.last_id is not None:
            return max(state.last_id, self.state.last_id or 0)
        staged_state = state.replace(urls=draft.preview().read("urls"))
        return max(staged_state.highest_id(), self.state.highest_id())

    def _after(self, draft: SnapshotDraft) -> Store:
        return Store(
            draft.preview() if self._deferred else draft.publish(), self._deferred
        )
