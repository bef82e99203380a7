"""A versioned Parquet table with a primary key and atomic commits.

Each write adds a numbered folder, which is committed once Spark writes its success marker. A folder holds
either a full snapshot or a delta of changed rows, so the cost of a batch is roughly proportional to its
changes. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.lineage import checkpoint_with_metrics
from linkloom.plans.skew import first_per_group
from linkloom.sources import folders
from linkloom.sources.tables import read_folders

# Compact the delta folders into one when there are more than this many, to keep reads fast.
MAX_CHANGE_FOLDERS = 16
# Compaction rewrites the full table only when the deltas reach this fraction of the snapshot's size.
MAX_CHANGE_SHARE = 0.1
ROWS_PER_PART_SETTING = "spark.linkloom.rowsPerPart"
DEFAULT_ROWS_PER_PART = 50_000
VERSION_FOLDER = re.compile(r"([0-9]{9})-(whole|changes|folded)(?:-(\w+))?")


@dataclass(frozen=True)
class Version:
    """A single version folder. `label` is an optional writer-supplied tag describing its contents."""

    path: str
    number: int
    kind: str
    label: str | None

    @property
    def is_whole(self) -> bool:
        return self.kind == "whole"


class VersionedTable:
    """A table stored at `path`, with the given `schema` and primary key columns `keys`.

    With `for_lookups`, the table is hash-partitioned on its first key into partitions of a fixed target size,
    so `rows_for` reads at most one partition per lookup key regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        for_lookups: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.for_lookups = for_lookups

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by label, or None if there is none."""
        candidates = (
            version
            for version in self._newest_first()
            if label in (None, version.label)
        )
        return next(
            (
                version
                for version in candidates
                if folders.is_complete(self.spark, version.path)
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Read the latest committed version. Later writes don't affect the returned DataFrame."""
        return self._read(lambda folder: [folder])

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows that match `lookup_keys` on all of its columns, which must include the first key.

        Unlike an outer join from the batch, a semi join lets Spark broadcast a small batch and avoid a table shuffle.
        """
        rows = self._read(lambda folder: self._touched_parts(folder, lookup_keys))
        return rows.join(
            lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        ).select(*rows.columns)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with `rows` and read them back."""
        return read_folders(
            self.spark, self.schema, [self._write(rows, "whole", label)]
        )

    def merge(self, changes: DataFrame, label: str | None = None) -> None:
        """Upsert `changes` (one row per key), deleting keys whose optional `deleted` column is true."""
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        snapshot_path, delta_paths = self._live_folders()
        if snapshot_path is None:
            self._write(
                changes.filter(~F.col("deleted")).drop("deleted"), "whole", label
            )
        else:
            self._write(changes, "changes", label)
        if len(delta_paths) >= MAX_CHANGE_FOLDERS:
            self._compact(label)

    def superseded_folders(self) -> list[str]:
        """List the folders needed only by readers of older versions, for a retention policy to delete."""
        snapshot_path, delta_paths = self._live_folders()
        live = [*delta_paths, snapshot_path] if snapshot_path else [""]
        return [
            version.path
            for version in self._newest_first()
            if version.path < live[0] and version.path not in live
        ]

    def _read(self, resolve_paths: Callable[[str], list[str]]) -> DataFrame:
        snapshot_path, delta_paths = self._live_folders()
        rows = read_folders(
            self.spark,
            self.schema,
            resolve_paths(snapshot_path) if snapshot_path else [],
        )
        if not delta_paths:
            return rows
        changes = self._last_changes(delta_paths, resolve_paths)
        unchanged = rows.join(
            changes.select(*self.keys), self.keys, "left_anti"
        ).select(*rows.columns)
        return unchanged.union(changes.filter(~F.col("deleted")).select(*rows.columns))

    def _last_changes(
        self, delta_paths: Sequence[str], resolve_paths: Callable[[str], list[str]]
    ) -> DataFrame:
        paths = [path for folder in delta_paths for path in resolve_paths(folder)]
        changes = read_folders(
            self.spark, f"{self.schema}, deleted boolean, version bigint", paths
        )
        return (
            first_per_group(changes, self.keys, [F.desc("version")])
            if len(delta_paths) > 1
            else changes
        )

    def _compact(self, label: str | None) -> None:
        snapshot_path, delta_paths = self._live_folders()
        delta_bytes = sum(
            folders.get_size_bytes(self.spark, folder) for folder in delta_paths
        )
        if delta_bytes < MAX_CHANGE_SHARE * folders.get_size_bytes(
            self.spark, snapshot_path
        ):
            self._write(
                self._last_changes(delta_paths, lambda folder: [folder]),
                "folded",
                label,
            )
        else:
            self._write(self.read(), "whole", label)

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> str:
        next_version = (
            max((version.number for version in self._newest_first()), default=0) + 1
        )
        path = f"{self.path}/{next_version:09d}-{kind}" + (f"-{label}" if label else "")
        if kind != "whole":
            rows = rows.withColumn("version", F.lit(next_version).cast("bigint"))
        partition_cols = {}
        if self.for_lookups and kind != "changes":
            rows, metrics = checkpoint_with_metrics(rows, count=F.count("*"))
            rows_per_partition = int(
                self.spark.conf.get(ROWS_PER_PART_SETTING, str(DEFAULT_ROWS_PER_PART))
            )
            if (num_partitions := math.ceil(metrics["count"] / rows_per_partition)) > 1:
                partition_cols = {
                    "parts": F.lit(num_partitions),
                    "part": self._part(num_partitions),
                }
                rows = rows.withColumns(partition_cols).repartition("part")
        rows.write.options(**folders.SUCCESS_MARKER_OPTIONS).partitionBy(
            *partition_cols
        ).parquet(path)
        return path

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(parts))

    def _touched_parts(self, folder: str, lookup_keys: DataFrame) -> list[str]:
        name = next(iter(folders.list_names(self.spark, folder)), "")
        if not name.startswith("parts="):
            return [folder]
        partition_ids = (
            lookup_keys.select(self._part(int(name.removeprefix("parts="))))
            .distinct()
            .collect()
        )
        return folders.partitions(
            self.spark, f"{folder}/{name}", "part", [part for (part,) in partition_ids]
        )

    def _newest_first(self) -> list[Version]:
        matches = filter(
            None,
            map(
                VERSION_FOLDER.fullmatch,
                reversed(folders.list_names(self.spark, self.path)),
            ),
        )
        return [
            Version(f"{self.path}/{match[0]}", int(match[1]), match[2], match[3])
            for match in matches
        ]

    def _live_folders(self) -> tuple[str | None, list[str]]:
        """Return the paths of the latest committed snapshot and later committed deltas not superseded by compaction."""
        delta_paths, is_compacted = [], False
        for version in self._newest_first():
            if (version.is_whole or not is_compacted) and folders.is_complete(
                self.spark, version.path
            ):
                if version.is_whole:
                    return version.path, delta_paths
                delta_paths.append(version.path)
                is_compacted = version.kind == "folded"
        return None, []
