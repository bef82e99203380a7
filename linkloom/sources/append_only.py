"""An append-only Parquet table with idempotent inserts, deduplicated by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.lineage import checkpoint_with_metrics
from linkloom.sources import folders
from linkloom.sources.tables import read_folders

# Number of revision ids per range partition in the library's log tables.
REVISIONS_PER_FOLDER = 1_000_000


class AppendOnlyTable:
    """An append-only Parquet table at `path` with the given `schema`.

    Batches are deduplicated against the table itself, so no state accumulates in memory and a partial
    write can be completed by retrying it. The first column in `keys` should increase over time. If it
    is numeric, `ids_per_folder` range-partitions the table on it, and each batch scans only the partitions
    it touches, however far apart they are. `ids_per_folder` must not change once the table exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        ids_per_folder: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.ids_per_folder = ids_per_folder

    def read(self) -> DataFrame:
        """Return the rows appended so far."""
        return read_folders(
            self.spark,
            self.schema,
            [self.path] if folders.exists(self.spark, self.path) else [],
        )

    def insert_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not already in the table. `df` must not contain duplicate keys."""
        leading_key = F.col(self.keys[0])
        id_range = (
            F.expr(f"{self.keys[0]} DIV {self.ids_per_folder}")
            if self.ids_per_folder
            else F.lit(0)
        )
        if folders.exists(self.spark, self.path):
            df, key_stats = checkpoint_with_metrics(
                df,
                low=F.min(leading_key),
                high=F.max(leading_key),
                ranges=F.collect_set(id_range),
            )
            if key_stats["low"] is None:
                return
            candidates = self._read_ranges(key_stats["ranges"]).filter(
                leading_key.between(key_stats["low"], key_stats["high"])
            )
            # Semi-joining first lets Spark broadcast a small batch instead of shuffling the table.
            existing_keys = candidates.select(*self.keys).join(
                df.select(*self.keys), self.keys, "left_semi"
            )
            df = df.join(existing_keys, self.keys, "left_anti").select(*df.columns)
        if self.ids_per_folder:
            rebalanced = df.withColumn("id_range", id_range).hint(
                "rebalance", "id_range"
            )
            rebalanced.sortWithinPartitions("id_range", leading_key).write.parquet(
                self.path, "append", "id_range"
            )
        else:
            df.sortWithinPartitions(leading_key).write.parquet(self.path, "append")

    def _read_ranges(self, id_ranges: Sequence[int]) -> DataFrame:
        if not self.ids_per_folder:
            return self.read()
        return read_folders(
            self.spark,
            self.schema,
            folders.partitions(self.spark, self.path, "id_range", id_ranges),
        )
