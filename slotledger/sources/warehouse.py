"""Versioned table storage: Parquet directories plus a commit file listing the current ones.

A job writes new directories and then commits atomically, so readers never see partial changes and
a failed job leaves existing tables intact. Nothing is overwritten or deleted, so every earlier
commit serves as a backup. A warehouse should have only one writer at a time.

Growing tables are partitioned. Merges are copy-on-write: they rewrite the affected partitions and
swap their directories in the commit, so reading a table is always a plain scan.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, StructType

from slotledger.operators.frames import create_local_df, materialize
from slotledger.operators.id_sets import IdSet
from slotledger.operators.joins import is_small, join_on
from slotledger.sources.files import HadoopPath, scratch_path
from slotledger.sources.layouts import PARTITION_COLUMN, PartitionLayout

_WRITE_ID_COLUMN = "write_id"
_REMOVED_COLUMN = "_is_removed"

# Every table version is retained, so better compression is worth a slower codec.
_FILE_OPTIONS = {"compression": "zstd"}

# Merges add files. Above this average, the next merge compacts the partitions it rewrites.
MAX_FILES_PER_FOLDER = 16


class WriteConflictError(RuntimeError):
    """Another job committed to the warehouse while this one was writing."""


@dataclass(frozen=True)
class _Table:
    schema: dict
    folders: list[str]
    layout: PartitionLayout | None = None

    @classmethod
    def from_commit(
        cls, schema: dict, folders: list[str], layout: dict | None
    ) -> _Table:
        return cls(schema, folders, layout and PartitionLayout(**layout))

    def folders_near(self, df: DataFrame) -> list[str]:
        """Return the directories of the partitions that the rows in ``df`` belong to."""
        if not (self.layout and self.folders):
            return self.folders
        partitions = self.layout.partitions_of(df)
        return [
            folder for folder in self.folders if folder.rpartition("/")[2] in partitions
        ]


class Snapshot:
    """A view of the tables as of one commit.

    ``marks`` holds metadata committed with the tables, such as a stream's last batch.
    """

    def __init__(self, spark: SparkSession, root: str, version: int, content: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.marks: dict = content.get("marks", {})
        self._tables = {
            name: _Table.from_commit(**table)
            for name, table in content.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(
        self,
        name: str,
        or_empty: StructType | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to the partitions that the rows in ``near`` belong to.

        A missing table raises ``KeyError`` unless ``or_empty`` gives a schema for an empty result.
        """
        if name not in self and or_empty is not None:
            return create_local_df(self.spark, [], or_empty)
        if name not in self:
            raise KeyError(f"no table {name} in {self.root}")
        table = self._tables[name]
        return self._scan(
            table, table.folders if near is None else table.folders_near(near)
        )

    def _scan(self, table: _Table, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not folders:
            return create_local_df(self.spark, [], schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not table.layout:
            return self.spark.read.schema(schema).parquet(*paths)
        read_schema = (
            StructType(list(schema))
            .add(_WRITE_ID_COLUMN, "string")
            .add(PARTITION_COLUMN, "string")
        )
        reader = self.spark.read.option(
            "basePath", f"{self.root}/{folders[0].partition('/')[0]}"
        )
        return reader.schema(read_schema).parquet(*paths).select(schema.names)


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads see the transaction's own writes.

    A name such as ``staged/fct_appointments`` is a separate table that stores its files in the
    directory of ``fct_appointments``, which it can later replace. A table keeps its initial
    ``layout`` until it is replaced.
    """

    def replace(
        self, name: str, df: DataFrame, layout: PartitionLayout | None = None
    ) -> None:
        """Create or replace the table."""
        self._tables[name] = _Table(
            _stored_schema(df), self._write(name, df, layout), layout
        )

    def append(
        self, name: str, df: DataFrame, layout: PartitionLayout | None = None
    ) -> int:
        """Append rows without rewriting existing data and return the number appended."""
        table = self._tables.setdefault(name, _Table(_stored_schema(df), [], layout))
        schema = StructType.fromJson(table.schema)
        folders = self._write(name, df.select(schema.names).to(schema), table.layout)
        if row_count := self._scan(table, folders).count():
            self._tables[name] = replace(table, folders=[*table.folders, *folders])
        return row_count

    def merge(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        remove_if: Column | None = None,
        layout: PartitionLayout | None = None,
    ) -> DataFrame:
        """Upsert rows by ``key``, delete those matching ``remove_if``, and return the upserts.

        Keys in ``df`` must be unique, and matching is null-safe. A key must always map to the same
        partition. A table without a layout is a single partition and should be small.
        """
        table = self._tables.setdefault(name, _Table(_stored_schema(df), [], layout))
        schema = StructType.fromJson(table.schema)
        is_removed = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        changes = df.select(*schema.names, is_removed.alias(_REMOVED_COLUMN))
        changes = materialize(
            changes.to(StructType(list(schema)).add(_REMOVED_COLUMN, "boolean"))
        )
        upserts = changes.filter(~col(_REMOVED_COLUMN)).drop(_REMOVED_COLUMN)
        if not changes.isEmpty():
            affected_folders = table.folders_near(changes)
            existing = self._scan(table, affected_folders)
            merged = _upsert_rows(existing, changes.select(*key), upserts, table.layout)
            rewritten_folders = self._write(name, merged, table.layout)
            unchanged_folders = sorted(set(table.folders) - set(affected_folders))
            self._tables[name] = replace(
                table, folders=[*unchanged_folders, *rewritten_folders]
            )
        return upserts

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends."""
        df = self.read(name)
        layout = self._tables[name].layout
        self.replace(name, df if layout else df.hint("rebalance"), layout)

    def link(self, name: str, source: str) -> bool:
        """Make ``name`` a zero-copy clone of ``source``, or drop it if ``source`` does not exist.

        Return whether ``name`` changed.
        """
        previous = self._tables.pop(name, None)
        if source in self:
            self._tables[name] = self._tables[source]
        return self._tables.get(name) != previous

    def unite(self, name: str, sources: Sequence[str]) -> None:
        """Make ``name`` a zero-copy union of unpartitioned tables that share a schema."""
        folders = [
            folder for source in sources for folder in self._tables[source].folders
        ]
        self._tables[name] = _Table(self._tables[sources[0]].schema, folders)

    def rename(self, source: str, name: str) -> None:
        """Rename ``source`` to ``name``, replacing any existing table of that name."""
        self._tables[name] = self._tables.pop(source)

    def forget(self, name: str) -> None:
        """Drop the table if it exists. It remains available in earlier commits."""
        self._tables.pop(name, None)

    def _write(
        self, name: str, df: DataFrame, layout: PartitionLayout | None
    ) -> list[str]:
        write_folder = (
            f"{_WRITE_ID_COLUMN}={self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        )
        folder = f"{name.rpartition('/')[2]}/{write_folder}"
        target = HadoopPath(self.spark, f"{self.root}/{folder}")
        if not layout:
            df.write.options(**_FILE_OPTIONS).parquet(target.path)
            return [folder]
        writer = layout.cluster(df).write.options(**_FILE_OPTIONS)
        writer.parquet(target.path, partitionBy=layout.columns)
        return [f"{folder}/{partition}" for partition in target.subfolders()]

    def _content(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps({"tables": tables, "marks": self.marks}, sort_keys=True)


class Warehouse:
    """Versioned tables under ``root``, by default a scratch path deleted at application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "warehouse")
        self._known_version = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of ``version``, which defaults to the latest commit."""
        version = self._latest_version() if version is None else version
        return Snapshot(self.spark, self.root, version, self._content(version))

    def read(self, name: str, or_empty: StructType | None = None) -> DataFrame:
        return self.snapshot().read(name, or_empty)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or is discarded if the block raises."""
        version = self._latest_version()
        txn = Transaction(self.spark, self.root, version, self._content(version))
        initial_content = txn._content()
        yield txn
        if txn._content() == initial_content:
            return
        try:
            self._commit_file(version + 1).create_text(txn._content())
        except FileExistsError as error:
            raise WriteConflictError(
                f"{self.root} changed after commit {version}"
            ) from error

    def publish(
        self, name: str, df: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Create or replace one table in its own transaction and read it back."""
        with self.transaction() as txn:
            txn.replace(name, df, layout)
        return txn.read(name)

    def superseded_folders(self, keep_commits: int) -> list[str]:
        """List directories referenced only by commits older than the last ``keep_commits``.

        They can be archived or deleted once those commits are no longer needed as backups.
        """
        if keep_commits < 1:
            raise ValueError("the latest commit must be kept")
        latest = self._latest_version()
        last_versions = {
            folder: version
            for version in range(1, latest + 1)
            for table in self._content(version)["tables"].values()
            for folder in table["folders"]
        }
        expired = (
            folder
            for folder, version in last_versions.items()
            if version <= latest - keep_commits
        )
        return [f"{self.root}/{folder}" for folder in sorted(expired)]

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_commits/{version:08d}.json")

    def _content(self, version: int) -> dict:
        return json.loads(self._commit_file(version).read_text()) if version else {}

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing files.
        version, stride = self._known_version, 1
        while stride:
            if self._commit_file(version + stride).exists():
                version += stride
                stride *= 2
            else:
                stride //= 2
        self._known_version = version
        return version


def _upsert_rows(
    existing: DataFrame,
    keys: DataFrame,
    upserts: DataFrame,
    layout: PartitionLayout | None,
) -> DataFrame:
    """Drop the rows matching ``keys`` from ``existing`` and add ``upserts``.

    Existing rows are already partitioned, so they are rewritten without a shuffle where possible.
    """
    key_cols = keys.columns
    has_integer_key = len(key_cols) == 1 and isinstance(
        keys.schema[0].dataType, IntegralType
    )
    if not (layout and has_integer_key) or is_small(existing):
        return join_on(existing, keys, key_cols, "anti", null_safe=True).unionByName(
            upserts
        )
    changed_ids = IdSet(keys, null_safe=True)
    unchanged = changed_ids.drop(existing, spread_by=key_cols)
    files = existing.inputFiles()
    folders = {file.rpartition("/")[0] for file in files}
    if changed_ids.is_broadcast and len(files) <= MAX_FILES_PER_FOLDER * len(folders):
        return layout.label(unchanged).unionByName(layout.cluster(upserts))
    return unchanged.unionByName(upserts)


def _stored_schema(df: DataFrame) -> dict:
    return df.drop(PARTITION_COLUMN).schema.toNullable().jsonValue()
