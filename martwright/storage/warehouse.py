"""Named Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A small versioned JSON manifest then lists the current
directories, and readers use only the latest manifest. An interrupted job therefore leaves the
previous tables readable, and a job's progress metadata is committed atomically with its data. A
multi-step job stages its results in a draft, which readers see only once it is published.

A warehouse supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from martwright.session import run_concurrently
from martwright.storage.files import Location, OwnedFolder, OwnedPath
from martwright.storage.parts import COMPRESSION, write_partitioned
from martwright.storage.scratch import allocate_scratch_folder

# Paths follow <table>/write=<random name>/<partition column>=<value> to allow partition pruning.
_WRITE_PREFIX = "write="
_HIDDEN_PARTITION_COLUMN = "table_part"

# Each task writes a file to every partition that it has rows for. Above this many partitions, an
# extra shuffle costs less than the resulting small files.
_FEW_PARTITIONS_THRESHOLD = 8

# This many appends in one size tier are compacted into one, until they reach the size below.
_APPENDS_PER_TIER = 8
_COMPACT_BYTES = 2**30

# Paths written by this process, keyed by warehouse root and path. Nothing else is ever deleted.
_owned_paths: dict[str, dict[str, OwnedPath]] = defaultdict(dict)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


@lru_cache(maxsize=16)
def _scan_cached(
    table: Location, folders: tuple[str, ...], schema_json: str, pruned: bool
) -> DataFrame:
    """Return a memoized scan. Written directories are immutable, so file listings can be reused."""
    schema = StructType.fromJson(json.loads(schema_json))
    if not folders:
        return create_empty_table(table.spark, schema)
    reader = table.spark.read.schema(schema)
    if not pruned:
        return reader.parquet(*folders)
    return reader.option("basePath", table.path).parquet(*folders).select(schema.names)


class Snapshot(Mapping[str, DataFrame]):
    """A warehouse's tables, keyed by name, and progress metadata (``notes``) as of one commit."""

    def __init__(self, root: Location, manifest: dict[str, Any]) -> None:
        self.notes: dict[str, Any] = manifest.setdefault("notes", {})
        self._tables: dict[str, Any] = manifest.setdefault("tables", {})
        self._root = root

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def folders(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the Parquet directories of a table, or only those of the given partitions."""
        if name not in self:
            raise KeyError(f"{self._root.path} has no complete table {name}")
        partition_paths = self._tables[name]["parts"]
        selected = (
            partition_paths
            if partitions is None
            else [p for p in partitions if p in partition_paths]
        )
        return [(self._root / name / partition_paths[p]).path for p in selected]

    def location(self, name: str) -> str | None:
        """Return the single directory holding the full table, or None after incremental writes."""
        folder_name = self._tables[name].get("whole")
        return folder_name and (self._root / name / folder_name).path

    def partition_column(self, name: str) -> str | None:
        """Return the table's partition column, or None if it has none or the column is hidden."""
        return (
            None if self.has_hidden_parts(name) else self._tables[name].get("parted_by")
        )

    def has_hidden_parts(self, name: str) -> bool:
        """Return whether the table is partitioned by an expression known only to its writer."""
        return self._tables[name].get("parted_by") == _HIDDEN_PARTITION_COLUMN

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions."""
        folders = tuple(self.folders(name, partitions))
        schema_json = json.dumps(self._tables[name]["schema"])
        return _scan_cached(
            self._root / name, folders, schema_json, bool(self.partition_column(name))
        )

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name, for use in ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers see them only after commit."""

    def __init__(self, root: Location, manifest: dict[str, Any]) -> None:
        super().__init__(root, manifest)
        self._written: list[OwnedFolder] = []

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(name, {"schema": schema.jsonValue(), "parts": {}})

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self._tables.pop(name, None)

    def clear(self) -> None:
        """Drop all tables and clear the progress metadata."""
        self._tables.clear()
        self.notes.clear()

    def adopt(self, name: str, source: Snapshot) -> None:
        """Shallow-clone a table from a snapshot of the same warehouse, without copying data."""
        self._tables[name] = json.loads(json.dumps(source._tables[name]))

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``df``, partitioned by the ``partition_by`` column if given."""
        self.drop(name)
        folder = self._write(name, df, partition_by)
        self._tables[name]["whole"] = folder.name

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_columns: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite tables concurrently, so that small ones do not leave the cluster idle."""

        def replace_table(name: str) -> None:
            self.replace(name, tables[name], (partition_columns or {}).get(name))

        run_concurrently(self._root.spark, replace_table, tables)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing data, and return a scan of the new rows."""
        folder = self._write(name, df, None)
        if (size := folder.size()) < _COMPACT_BYTES:
            tiers = self._tables[name].setdefault("tiers", {})
            tiers[folder.name] = int(math.log(size + 1, _APPENDS_PER_TIER))
        return self._root.spark.read.schema(df.schema).parquet(folder.path)

    def compact(self, name: str) -> None:
        """Compact small appends by size tier, which keeps write amplification low."""
        tiers = self._tables[name].get("tiers", {})
        for tier in sorted(set(tiers.values())):
            tier_folders = [folder for folder in tiers if tiers[folder] == tier]
            if len(tier_folders) >= _APPENDS_PER_TIER:
                self.append(name, self.read(name, tier_folders).hint("rebalance"))
                for folder in tier_folders:
                    del tiers[folder], self._tables[name]["parts"][folder]

    def replace_parts(
        self, name: str, df: DataFrame, partition_by: Column | str
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``partition_by`` must be a non-null, low-cardinality date or integer, such as a month or an
        ID range. If it is a column name, filters on that column benefit from partition pruning.
        """
        self._write(name, df, partition_by)

    def merge(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Merge ``df`` into the affected partitions and return their partition values.

        ``merge_fn`` takes the union of their existing and new rows and returns the rows to store.
        """
        self.create(name, df.schema)
        affected_partitions = sorted(
            str(row[0]) for row in df.select(partition_by).distinct().collect()
        )
        merged_df = merge_fn(self.read(name, affected_partitions).unionByName(df))
        if len(affected_partitions) > _FEW_PARTITIONS_THRESHOLD:
            # Range partitioning sends a small partition to one task and splits a large one over many.
            merged_df = merged_df.repartitionByRange(
                partition_by, xxhash64(*merged_df.columns)
            )
        if affected_partitions:
            self.replace_parts(name, merged_df, partition_by)
        return affected_partitions

    def discard(self) -> None:
        """Delete the directories written by this transaction."""
        for folder in self._written:
            folder.remove()

    def _write(
        self, name: str, df: DataFrame, partition_by: Column | str | None
    ) -> OwnedFolder:
        partition_column = (
            _HIDDEN_PARTITION_COLUMN
            if isinstance(partition_by, Column)
            else partition_by
        )
        partition_paths = self._parts_to_change(name, df, partition_column)
        owned_paths = _owned_paths[self._root.path]
        folder = OwnedFolder(self._root / name, f"{_WRITE_PREFIX}rows")
        self._written.append(owned_paths.setdefault(folder.path, folder))
        if partition_column is None:
            df.write.parquet(folder.path, compression=COMPRESSION)
            partition_paths[folder.name] = folder.name
            return folder

        output_df = (
            df.withColumn(partition_column, partition_by)
            if partition_column == _HIDDEN_PARTITION_COLUMN
            else df
        )
        write_partitioned(output_df, partition_column, folder.path)
        children = [folder.own_child(child) for child in folder.children()]
        for child in children:
            partition_paths[child.name.removeprefix(f"{partition_column}=")] = (
                f"{folder.name}/{child.name}"
            )
            owned_paths[child.path] = child
        if not children:
            # An empty partitioned write creates no files, but other readers need one for the schema.
            df.limit(0).write.parquet(folder.path, mode="append")
        return folder

    def _parts_to_change(
        self, name: str, df: DataFrame, partition_column: str | None
    ) -> dict[str, str]:
        """Validate the schema and partitioning, and return the table's mutable partition map.

        Schema and partitioning are fixed until the table is replaced. Loads that partitioned it
        differently would miss each other's rows and create duplicates.
        """
        self.create(name, df.schema)
        table = self._tables[name]
        stored_schema = StructType.fromJson(table["schema"]).simpleString()
        if df.schema.simpleString() != stored_schema:
            raise ValueError(
                f"{name} holds {stored_schema}, not {df.schema.simpleString()}"
            )
        if table.setdefault("parted_by", partition_column) != partition_column:
            raise ValueError(
                f"another job keeps {name} in other parts than this one needs"
            )
        table.pop("whole", None)
        return table["parts"]


class Warehouse:
    """Versioned tables under ``root``. Without a root, they are deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            Location(spark, root)
            if root
            else allocate_scratch_folder(spark, "warehouse")
        )
        self._manifests = self.root / "_manifests"

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        return max(self._versions(), default=0)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Later commits do not affect it."""
        return Snapshot(self.root, self._manifest(self.version()))

    def draft(self) -> Snapshot:
        """Return a snapshot of the unpublished draft, which may be empty."""
        return Snapshot(self.root, self._manifest(self.version()).get("draft", {}))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if name not in self.snapshot():
            with self.change() as txn:
                txn.create(name, schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return a scan of the written data."""
        with self.change() as txn:
            txn.replace(name, df)
        return txn.read(name)

    @contextmanager
    def change(self, draft: bool = False) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or rolls back if the block raises."""
        with self._next_manifest() as manifest:
            txn = Transaction(
                self.root, manifest.setdefault("draft", {}) if draft else manifest
            )
            try:
                yield txn
            except Exception:
                txn.discard()
                raise

    def publish_draft(self, outdated: Collection[str] = ()) -> None:
        """Atomically drop the ``outdated`` tables and publish the draft's tables and metadata."""
        with self._next_manifest() as manifest:
            draft = Snapshot(self.root, manifest.pop("draft"))
            txn = Transaction(self.root, manifest)
            for name in outdated:
                txn.drop(name)
            for name in draft:
                txn.adopt(name, draft)
            txn.notes.update(draft.notes)

    def superseded(self, kept_versions: int = 1) -> list[str]:
        """List the manifests and directories not referenced by the last ``kept_versions`` commits.

        Call this only when no other writer is active, or its uncommitted directories are listed too.
        """
        referenced_paths = self._needed(kept_versions)
        candidates = [*map(self._manifest_file, self._versions())]
        for table in (self.root / name for name in self.root.children()):
            for write_folder in (
                table / name
                for name in table.children()
                if name.startswith(_WRITE_PREFIX)
            ):
                children = (
                    write_folder.children()
                    if write_folder.path in referenced_paths
                    else []
                )
                candidates += [
                    write_folder,
                    *(write_folder / name for name in children if "=" in name),
                ]
        return [
            location.path
            for location in candidates
            if location.path not in referenced_paths
        ]

    def expire(self, kept_versions: int = 1) -> list[str]:
        """Delete and return the ``superseded`` paths written by this process.

        Readers still scanning an expired snapshot will fail. Paths written by other runs are never
        deleted; they are left to the storage system's retention tools.
        """
        referenced_paths = self._needed(kept_versions)
        owned_paths = _owned_paths[self.root.path]
        return [
            path
            for path in sorted(owned_paths.keys() - referenced_paths)
            if owned_paths.pop(path).remove()
        ]

    def _needed(self, kept_versions: int) -> set[str]:
        if kept_versions < 1:
            raise ValueError("the latest version must be kept")
        referenced_paths = set()
        for version in self._versions()[-kept_versions:]:
            manifest = self._manifest(version)
            referenced_paths.add(self._manifest_file(version).path)
            for section in (manifest, manifest.get("draft", {})):
                snapshot = Snapshot(self.root, section)
                folders = {
                    folder for name in snapshot for folder in snapshot.folders(name)
                }
                parent_folders = {folder.rpartition("/")[0] for folder in folders}
                referenced_paths |= (
                    folders | parent_folders | set(map(snapshot.location, snapshot))
                )
        return referenced_paths

    @contextmanager
    def _next_manifest(self) -> Iterator[dict[str, Any]]:
        version = self.version()
        manifest = self._manifest(version)
        yield manifest
        target = self._manifest_file(version + 1)
        if self.version() != version:
            raise FileExistsError(f"another writer has committed {target.path}")
        pending = self._manifests / f"_pending-{uuid4().hex}"
        pending.write_text(json.dumps(manifest))
        pending.rename(target)
        _owned_paths[self.root.path][target.path] = OwnedPath(self.spark, target.path)

    def _versions(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self._manifests.children()]

    def _manifest(self, version: int) -> dict[str, Any]:
        return json.loads(self._manifest_file(version).read_text()) if version else {}

    def _manifest_file(self, version: int) -> Location:
        return self._manifests / f"{version:012d}.json"
