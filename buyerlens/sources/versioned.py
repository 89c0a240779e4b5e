"""Versioned Parquet tables that jobs can both read and modify.

Spark can't overwrite files it is reading, and an interrupted overwrite loses rows. Each change is
therefore written to a new numbered folder, which is committed by its ``_SUCCESS`` marker::

    000000000-000-input/    no rows, only a reference to the input table that this table extends
    000000001-000-changes/  an interrupted first attempt at version 1
    000000001-001-changes/  the rows inserted or updated by version 1
    000000008-001-since1/   versions 1 to 8 compacted, so that reads open fewer folders
    000000009-000-full/     a full snapshot of the table

Nothing is overwritten. Rewriting a version supersedes the earlier attempt, which makes replaying
a load or micro-batch idempotent. A table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from buyerlens.operators.pruning import narrowed_to
from buyerlens.sources import files
from buyerlens.sources.scratch import materialize

# Appended folders of similar size are compacted in groups of this many, so reads open O(log n).
MERGE_FOLDERS = 8

_FOLDER_NAME = re.compile(r"(\d+)-(\d+)-(input|full|changes|since\d+)")
_DESCRIPTION = "_table.json"
_DESCRIBED = ("schema", "key", "sorted_by", "follows")
_REMOVED, _VERSION = "_removed", "_version"

VersionMetadata = Mapping[str, Any]


class _VersionFolder(NamedTuple):
    version: int
    attempt: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.version:09d}-{self.attempt:03d}-{self.kind}"

    @property
    def is_merged(self) -> bool:
        return self.kind.startswith("since")

    @property
    def first_version(self) -> int:
        """The earliest version covered by this folder."""
        if self.is_merged:
            return int(self.kind.removeprefix("since"))
        return self.version if self.kind == "changes" else 0


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``. With a ``key``, reads return the latest row for each key.

    A keyed table is rewritten in full once a read would span ``max_folders`` folders. Each folder
    is sorted on the ``sorted_by`` columns to enable data skipping. If ``follows`` names a sibling
    table, a version is visible only once that table has committed it too. With ``expire``,
    folders written by this instance are deleted once they are superseded.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    max_folders: int = 16
    sorted_by: Sequence[str] = ()
    follows: str | None = None
    expire: bool = False
    _written: set[str] = field(default_factory=set, repr=False, compare=False)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "VersionedTable | None":
        """Load the table at ``path`` from its stored descriptor, or return ``None`` if absent."""
        descriptor = cls(spark, path, schema="")._description()
        return (
            cls(spark, path, **{n: descriptor[n] for n in _DESCRIBED})
            if descriptor
            else None
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        table = cls.find(spark, path)
        if table is None:
            raise FileNotFoundError(f"No table is stored at {path}.")
        return table

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if the table doesn't exist yet."""
        latest = self._newest()
        return latest.version if latest else -1

    def notes(self, before: int | None = None) -> VersionMetadata:
        """Return the accumulated writer metadata. Entries commit atomically with their version."""
        return self._description(before).get("notes", {})

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        folders = self._live_folders(
            self._first_unfinished() if before is None else before
        )
        if not self.key or len(folders) < 2:
            return self._scan(folders)
        base_folder, *change_folders = folders
        changes = self._with_versions(change_folders)
        unchanged = self._matching(self._scan([base_folder]), changes, "left_anti")
        return unchanged.union(self._latest(changes))

    def look_up(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the rows for ``keys`` prior to version ``before``, avoiding a full-table shuffle.

        The table must exist before that version. ``keys`` may omit trailing key columns.
        """
        stored_df = self._with_versions(self._live_folders(before))
        pruned_df = narrowed_to(stored_df, keys, self.key[0], null_is_key=True)
        return self._matching(self._latest(pruned_df), keys, "left_semi")

    def read_since(self, version: int) -> DataFrame:
        """Read the rows appended in or after ``version``."""
        return self._scan(self._live_folders(since=version, merged=False))

    def read_marking(self, version: int, flag_col: str) -> DataFrame:
        """Read an unkeyed table, flagging the rows appended in or after ``version``."""
        previous_df = self.read(before=version).withColumn(flag_col, lit(False))
        return previous_df.union(
            self.read_since(version).withColumn(flag_col, lit(True))
        )

    def parquet_paths(self, merged: bool = True) -> list[str]:
        """Return the Parquet paths that make up an unkeyed table, oldest first.

        With ``merged=False``, return the original paths, which are stable across compactions.
        """
        folders = self._live_folders(self._first_unfinished(), merged=merged)
        paths = [self._at(folder) for folder in folders if folder.kind != "input"]
        if len(paths) == len(folders):
            return paths
        input_path = self.notes()["input"]
        input_table = self.find(self.spark, input_path)
        return [
            *(input_table.parquet_paths(merged) if input_table else [input_path]),
            *paths,
        ]

    def start_from(self, path: str, distinct: bool = False) -> None:
        """Initialize version 0 as a zero-copy reference to ``path``, unless this table exists."""
        if self.key:
            raise ValueError("Only a table without key can carry on another.")
        if self.last_version() < 0:
            metadata = {
                "input": files.qualify_path(self.spark, path),
                "input_distinct": distinct,
            }
            self._write(None, 0, "input", metadata)

    def replace(
        self, rows: DataFrame, version: int | None = None, **metadata: Any
    ) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(self._conform(rows), version, "full", metadata)

    def append(
        self, rows: DataFrame, version: int | None = None, **metadata: Any
    ) -> None:
        """Append ``rows`` to an unkeyed table."""
        self._write(self._conform(rows), version, "changes", metadata)
        while folders := self._due_for_merging():
            kind = f"since{folders[0].first_version}"
            self._write(self._scan(folders), folders[-1].version, kind, {})

    def annotate(self, **metadata: Any) -> None:
        """Commit a metadata-only version."""
        self._write(None, None, "changes", metadata)

    def upsert(
        self,
        rows: DataFrame,
        version: int,
        removed: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Insert or update ``rows``, which must be unique by key.

        Keys in ``removed`` are deleted and must not also appear in ``rows``.
        """
        changes = self._conform(rows)
        num_folders = len(self._live_folders(before=version))
        if removed is not None and num_folders:
            tombstones = removed.select(*self.key, lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if num_folders < self.max_folders:
            self._write(changes, version, "changes", metadata)
        else:
            changes = materialize(changes)
            unchanged = self._matching(self.read(before=version), changes, "left_anti")
            upserts = (
                changes if removed is None else changes.filter(col(_REMOVED).isNull())
            )
            self.replace(unchanged.union(self._conform(upserts)), version, **metadata)

    def accumulate(
        self,
        rows: DataFrame,
        version: int,
        combine: Mapping[str, Callable[[str], Column]],
        **metadata: Any,
    ) -> None:
        """Merge partial aggregates into the stored ones, with one aggregate function per column."""

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            agg_exprs = [
                agg_func(column).alias(column) for column, agg_func in combine.items()
            ]
            return df.groupBy(*self.key).agg(*agg_exprs)

        changes = aggregate_by_key(rows)
        if self._newest(before=version):
            changes = materialize(self._conform(changes))
            changes = aggregate_by_key(
                changes.union(self.look_up(changes, before=version))
            )
        self.upsert(changes, version, **metadata)

    def compact(self) -> None:
        """Compact the table into one folder, keeping its version so loads and streams continue."""
        version = max(self.last_version(), 0)
        self._write(self.read(before=version + 1), version, "since0", self.notes())

    def superseded_paths(self) -> list[str]:
        """Return the folders not needed for reads or replays, which a retention job can delete."""
        latest = self.last_version()
        required = {*self._live_folders(), *self._live_folders(before=latest)}
        return [
            self._at(f)
            for f in self._folders()
            if f.version < latest and f not in required
        ]

    def _at(self, folder: _VersionFolder) -> str:
        return f"{self.path}/{folder.name}"

    def _folders(self, before: int | None = None) -> list[_VersionFolder]:
        matches = map(
            _FOLDER_NAME.fullmatch, files.list_child_names(self.spark, self.path)
        )
        folders = (_VersionFolder(int(m[1]), int(m[2]), m[3]) for m in matches if m)
        return sorted(
            folder for folder in folders if before is None or folder.version < before
        )

    def _is_complete(self, folder: _VersionFolder) -> bool:
        return files.is_file(self.spark, f"{self._at(folder)}/_SUCCESS")

    def _newest(self, before: int | None = None) -> _VersionFolder | None:
        return next(filter(self._is_complete, reversed(self._folders(before))), None)

    def _description(self, before: int | None = None) -> dict[str, Any]:
        latest = self._newest(before)
        if latest is None:
            return {}
        return json.loads(
            files.read_text(self.spark, f"{self._at(latest)}/{_DESCRIPTION}")
        )

    def _first_unfinished(self) -> int | None:
        if self.follows is None:
            return None
        sibling_path = f"{self.path.rstrip('/').rpartition('/')[0]}/{self.follows}"
        return VersionedTable(self.spark, sibling_path, schema="").last_version() + 1

    def _live_folders(
        self, before: int | None = None, since: int = 0, merged: bool = True
    ) -> list[_VersionFolder]:
        """Return the latest committed folders covering each version exactly once, oldest first."""
        live = []
        for folder in reversed(self._folders(before)):
            if folder.version < since or (
                live and folder.version >= live[-1].first_version
            ):
                continue
            if (merged or not folder.is_merged) and self._is_complete(folder):
                live.append(folder)
        return live[::-1]

    def _due_for_merging(self) -> list[_VersionFolder]:
        appended = [
            folder for folder in self._live_folders() if folder.first_version > 0
        ]
        candidates = appended[-MERGE_FOLDERS:]
        spans = [folder.version - folder.first_version + 1 for folder in candidates]
        should_compact = (
            len(candidates) == MERGE_FOLDERS and spans[0] < MERGE_FOLDERS * spans[-1]
        )
        return candidates if should_compact and not self.key else []

    def _scan(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        paths = [self._at(folder) for folder in folders if folder.kind != "input"]
        dfs = [self.spark.read.schema(self.schema).parquet(*paths)] if paths else []
        if len(paths) < len(folders):
            metadata = self.notes()
            input_df = read_rows(self.spark, metadata["input"], self.schema)
            dfs.append(input_df.distinct() if metadata["input_distinct"] else input_df)
        if not dfs:
            return self._conform(self.spark.range(0).select()).limit(0)
        return reduce(DataFrame.union, dfs)

    def _with_versions(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {_REMOVED} boolean")
        dfs = (
            reader.parquet(self._at(folder)).withColumn(_VERSION, lit(folder.version))
            for folder in folders
        )
        return reduce(DataFrame.union, dfs)

    def _latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest row for each key, omitting keys whose latest row is a tombstone."""
        window = Window.partitionBy(*self.key).orderBy(desc(_VERSION))
        latest_df = changes.withColumn("_age", row_number().over(window)).filter(
            "_age = 1"
        )
        return latest_df.filter(col(_REMOVED).isNull()).drop("_age", _VERSION, _REMOVED)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Reorder and cast columns to match the table schema, filling missing ones with null."""
        return rows.to(StructType.fromDDL(self.schema))

    def _matching(
        self, stored_df: DataFrame, changes: DataFrame, how: str
    ) -> DataFrame:
        join_keys = [name for name in self.key if name in changes.columns]
        conditions = [
            col(f"stored.{k}").eqNullSafe(col(f"changes.{k}")) for k in join_keys
        ]
        return stored_df.alias("stored").join(changes.alias("changes"), conditions, how)

    def _write(
        self,
        rows: DataFrame | None,
        version: int | None,
        kind: str,
        metadata: VersionMetadata,
    ) -> None:
        version = self.last_version() + 1 if version is None else version
        same_or_later = [
            folder for folder in self._folders() if folder.version >= version
        ]
        if any(
            folder.version > version and self._is_complete(folder)
            for folder in same_or_later
        ):
            raise ValueError(f"{self.path} has a later version than {version} already.")
        attempts = [
            folder.attempt for folder in same_or_later if folder.version == version
        ]
        folder = _VersionFolder(version, max(attempts, default=-1) + 1, kind)
        descriptor = {name: getattr(self, name) for name in _DESCRIBED}
        descriptor["notes"] = {
            **self.notes(before=version + folder.is_merged),
            **metadata,
        }
        path = self._at(folder)
        files.write_text(self.spark, f"{path}/{_DESCRIPTION}", json.dumps(descriptor))
        if rows is None:
            files.write_text(self.spark, f"{path}/_SUCCESS", "")
        else:
            writer = (rows.orderBy(*self.sorted_by) if self.sorted_by else rows).write
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.parquet(path, mode="append")
        if self.expire:
            self._written.add(path)
            for superseded in self._written.intersection(self.superseded_paths()):
                files.remove(self.spark, superseded)
                self._written.remove(superseded)


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the versioned table or plain Parquet files at ``path`` with the given schema."""
    table = None if path.endswith(".parquet") else VersionedTable.find(spark, path)
    if table is None:
        return spark.read.schema(schema).parquet(path)
    return table.read().to(StructType.fromDDL(schema))
