"""Atomic commits across multiple Parquet tables.

Every write goes to a new directory. A small versioned manifest lists the directories in each
snapshot, and readers use the latest manifest. Commits are therefore atomic, and a failed job leaves
the previous version intact. Nothing is overwritten or deleted.

A table may be partitioned into one directory per ``part`` value. A job that first scopes its
snapshot to the affected partitions reads and replaces only those directories.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from dataclasses import replace as replace_fields
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.files import Folder
from crawlweave.plans.concurrency import run_concurrently
from crawlweave.plans.frames import empty_frame, union_all
from crawlweave.session import configure
from crawlweave.sources.buckets import read_bucketed, write_bucketed

_MANIFESTS = "_versions"
_FOLDER_NAME = re.compile(r"v(?P<version>\d+)-[0-9a-f]{32}")
# A table with this many directories is compacted before the next append.
MAX_FOLDERS_PER_TABLE = 64
# IDs are assigned to partitions in ranges of this size, so new IDs affect few partitions.
_ID_RANGE = 1024
_MIN_PARTITIONS = 8

Tables = dict[str, DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this job's changes are visible; retry it."""


@dataclass(frozen=True)
class PartitionScope:
    """A table's SQL partition expression (``part``) and affected partitions (``touched``)."""

    part: str
    touched: frozenset[int]

    def covers_row(self) -> Column:
        return F.expr(f"{self.part} IN ({', '.join(map(str, self.touched)) or 'NULL'})")

    def covers_folder(self, folder: str) -> bool:
        return int(folder.rpartition("=")[2]) in self.touched


@dataclass(frozen=True, eq=False)
class Snapshot:
    """A published version of the tables in a directory. Version 0 has no tables.

    Attributes:
        tables: Per-table metadata: ``schema``, optional ``buckets`` or ``part``, and ``folders``,
            which are relative to ``path`` unless the table was attached from an external location.
        properties: Small metadata values published with the tables.
        scopes: Partition filters by table name; see ``narrowed``.
    """

    spark: SparkSession
    path: str
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    scopes: dict[str, PartitionScope] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> Snapshot:
        path = Folder(configure(spark), str(path)).uri
        names = Folder(spark, f"{path}/{_MANIFESTS}").names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return cls.at(spark, path, max(versions)) if versions else cls(spark, path)

    @classmethod
    def at(cls, spark: SparkSession, path: str, version: int) -> Snapshot:
        """Load a specific version, which stays readable while its directories are retained."""
        path = Folder(spark, str(path)).uri
        manifest = Folder(spark, f"{path}/{_MANIFESTS}").read_text(
            f"{version:012d}.json"
        )
        return cls(spark, path, **json.loads(manifest))

    def partitioned(self) -> Snapshot:
        """Return a copy with the partition count (``parts``) set, by default one per core."""
        num_partitions = max(
            _MIN_PARTITIONS, self.spark.sparkContext.defaultParallelism
        )
        return replace_fields(
            self, properties={"parts": num_partitions} | self.properties
        )

    def part_by(self, key: str, kind: str) -> str:
        """Return the SQL partition expression: by date, ID range or hash, depending on key type."""
        if kind == "timestamp_ntz":
            return f"coalesce(unix_date(date({key})), 0)"
        key_expr = f"{key} DIV {_ID_RANGE}" if kind == "bigint" else f"xxhash64({key})"
        return f"pmod({key_expr}, {self.properties['parts']})"

    def narrowed(self, keys: Tables) -> Snapshot:
        """Return a copy with each named table pruned to the partitions containing its ``keys``.

        Each value in ``keys`` is a single-column DataFrame of partition keys. Replacing a scoped
        table replaces only those partitions. The snapshot must be ``partitioned``; bucketed tables
        are not pruned.
        """
        names = [name for name in keys if "buckets" not in self.tables.get(name, {})]
        exprs = {name: self.part_by(*keys[name].dtypes[0]) for name in names}
        partition_dfs = (
            keys[n].selectExpr(f"'{n}' AS name", f"{exprs[n]} AS part") for n in names
        )
        affected = union_all(partition_dfs).distinct().collect()
        scopes = {
            name: PartitionScope(
                expr, frozenset(row.part for row in affected if row.name == name)
            )
            for name, expr in exprs.items()
        }
        return replace_fields(self, scopes=self.scopes | scopes)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table at this version. If ``schema`` is given, a missing table reads as empty."""
        if name not in self.tables:
            if schema is None:
                raise KeyError(f"{self.path} has no table {name!r}")
            return empty_frame(self.spark, schema)
        table = self.tables[name]
        scope = self.scopes.get(name)
        folders = [f if ":" in f else f"{self.path}/{f}" for f in table["folders"]]
        if "buckets" in table:
            return read_bucketed(
                self.spark, *folders, table["schema"], **table["buckets"]
            )
        if scope and scope.part == table.get("part"):
            folders = list(filter(scope.covers_folder, folders))
            scope = None
        if not folders:
            return empty_frame(self.spark, table["schema"])
        df = self.spark.read.schema(table["schema"]).parquet(*folders)
        return df.filter(scope.covers_row()) if scope else df

    def unused_folders(self) -> list[str]:
        """List directories from older versions or failed jobs that this version does not reference.

        They are safe to delete once no reader uses an older version. In-progress writes are
        excluded.
        """
        in_use = {
            folder for table in self.tables.values() for folder in table["folders"]
        }
        tables = [
            name
            for name in Folder(self.spark, self.path).names()
            if name[0] not in "_."
        ]
        written = {
            f"{table}/{name}"
            for table in tables
            for name in Folder(self.spark, f"{self.path}/{table}").names()
            if (match := _FOLDER_NAME.fullmatch(name))
            and int(match["version"]) <= self.version
        }
        for parent_dir in written & {folder.rpartition("/")[0] for folder in in_use}:
            written ^= {parent_dir, *_list_partition_dirs(self, parent_dir)}
        return [f"{self.path}/{folder}" for folder in sorted(written - in_use)]

    def draft(self) -> SnapshotDraft:
        return SnapshotDraft(self)

    def publish(
        self, replace: Tables | None = None, append: Tables | None = None, **properties
    ) -> Snapshot:
        """Publish the next version with the given table replacements and appends."""
        draft = self.draft()
        draft.write_all(replace, append)
        draft.properties.update(properties)
        return draft.publish()


def _list_partition_dirs(snapshot: Snapshot, folder: str) -> list[str]:
    names = Folder(snapshot.spark, f"{snapshot.path}/{folder}").names()
    return [f"{folder}/{name}" for name in sorted(names) if name.startswith("part=")]


class SnapshotDraft:
    """Staged changes for the next version. Unchanged tables carry over without being rewritten."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.tables = dict(base.tables)
        self.properties = dict(base.properties)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table, or its scoped partitions, with ``rows`` and return the written table."""
        folder = f"{name}/v{self.base.version + 1}-{uuid4().hex}"
        path = f"{self.base.path}/{folder}"
        schema = rows.schema.toNullable().toDDL()
        table = self.tables.get(name, {}) | {"schema": schema, "folders": [folder]}
        if name in self.base.scopes:
            table = self._write_scope(name, rows, folder) | {"schema": schema}
        elif "part" in table:
            table["folders"] = self._write_parts(rows, table["part"], folder)
        elif "buckets" in table:
            write_bucketed(rows, path, **table["buckets"])
        else:
            rows.write.parquet(path)
        self.tables[name] = table
        return self.preview().read(name)

    def _write_scope(self, name: str, rows: DataFrame, folder: str) -> dict:
        """Write the affected partitions, or the full table if its partitioning does not match."""
        scope = self.base.scopes[name]
        table = self.base.tables.get(name, {"part": scope.part, "folders": []})
        if not scope.touched:
            return table
        reused = []
        if table.get("part") == scope.part:
            reused = [
                path for path in table["folders"] if not scope.covers_folder(path)
            ]
        else:
            full_table = replace_fields(self.base, scopes={}).read(name)
            rows = rows.unionByName(full_table.filter(~scope.covers_row()))
        return {
            "part": scope.part,
            "folders": reused + self._write_parts(rows, scope.part, folder),
        }

    def _write_parts(self, rows: DataFrame, part: str, folder: str) -> list[str]:
        rebalanced = rows.withColumn("part", F.expr(part)).hint("rebalance", "part")
        rebalanced.write.partitionBy("part").parquet(f"{self.base.path}/{folder}")
        return _list_partition_dirs(self.base, folder)

    def bucket(self, name: str, key: str, count: int) -> None:
        """Rewrite a table into ``count`` buckets by ``key``. Later versions keep the bucketing."""
        self.tables[name] = {"buckets": {"key": key, "count": count}}
        self.replace(name, self.base.read(name).repartition(count, key))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the published table, creating it if needed, and read them back."""
        existing_folders = self.base.tables.get(name, {}).get("folders", [])
        if len(existing_folders) >= MAX_FOLDERS_PER_TABLE:
            self.replace(name, self.base.read(name))
            existing_folders = self.tables[name]["folders"]
        written = self.replace(name, rows)
        self.tables[name]["folders"][:0] = existing_folders
        return written

    def drop(self, name: str) -> None:
        """Drop a table from the next version, keeping its files for readers of older versions."""
        self.tables.pop(name, None)

    def attach(self, name: str, path: str, schema: str) -> None:
        """Register existing Parquet data as a table. The data is never copied or modified."""
        self.tables[name] = {
            "schema": schema,
            "folders": [Folder(self.base.spark, path).uri],
        }

    def write_all(
        self, replace: Tables | None = None, append: Tables | None = None
    ) -> None:
        """Run ``replace`` and ``append`` on multiple tables concurrently."""
        writes = [partial(self.replace, *table) for table in (replace or {}).items()]
        writes += [partial(self.append, *table) for table in (append or {}).items()]
        run_concurrently(self.base.spark, writes)

    def preview(self) -> Snapshot:
        """Return an uncommitted snapshot of the staged changes, with the base version number."""
        return replace_fields(
            self.base,
            tables=dict(self.tables),
            properties=dict(self.properties),
            scopes={},
        )

    def publish(self) -> Snapshot:
        """Commit the draft, failing if another job has published since the base version."""
        snapshot = replace_fields(self.preview(), version=self.base.version + 1)
        manifest = {
            key: getattr(snapshot, key) for key in ("version", "tables", "properties")
        }
        content = json.dumps(manifest, indent=1, sort_keys=True).encode()
        try:
            Folder(snapshot.spark, f"{snapshot.path}/{_MANIFESTS}").create_file(
                f"{snapshot.version:012d}.json", content
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Version {snapshot.version} of {snapshot.path} already exists."
            ) from error
        return snapshot
