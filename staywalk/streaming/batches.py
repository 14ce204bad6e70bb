"""Tables that a stream keeps as one folder for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywalk.runtime import folder_names

# Batches after which they are merged into one table.
MERGED_AFTER = 50


@dataclass(frozen=True)
class BatchTable:
    """Rows below ``path``, each with the ``batch_id`` that wrote it.

    A replayed batch rewrites its folder, so replays change nothing. ``merge`` reduces rows of several
    batches to one for each key. Merged rows are stored from time to time, and readers take the newest
    merged table and the batches after it. Older folders are left to the storage's own clean-up.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.path}/batches/{batch_id:012d}")

    def _ids(self, kind: str) -> list[str]:
        """Batches, or merged tables by their last batch, that were written completely."""
        folder = f"{self.path}/{kind}"
        return [name for name in folder_names(self.spark, folder) if "_SUCCESS" in folder_names(self.spark, f"{folder}/{name}")]

    def all_batches(self) -> DataFrame | None:
        """The rows as they were written, or None before the first batch."""
        found = self._ids("batches")
        return self.spark.read.parquet(*[f"{self.path}/batches/{name}" for name in found]) if found else None

    def read(self) -> DataFrame | None:
        """One row for each key, or None before the first batch.

        Batches are merged and stored here when they have become many.
        """
        merged = self._ids("merged")[-1:]
        later = [name for name in self._ids("batches") if not merged or name > merged[0]]
        paths = [f"{self.path}/merged/{name}" for name in merged] + [f"{self.path}/batches/{name}" for name in later]
        if not paths:
            return None
        rows = self.merge(self.spark.read.parquet(*paths))
        if len(later) < MERGED_AFTER:
            return rows
        path = f"{self.path}/merged/{later[-1]}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
