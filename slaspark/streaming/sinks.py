"""Exactly-once table sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure, so a sink must
make writing the same batch twice harmless.  Here every micro-batch publishes
its result under a folder named by its batch id; a batch whose folder already
holds a committed write is skipped on replay.  Each attempt writes to its own
sub-folder, so a half-written attempt is never read and never has to be
deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from slaspark.sources import storage


class BatchVersionedTable:
    """A table whose versions are written one per micro-batch, named by batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def committed_attempt(self, batch_id: int) -> str | None:
        bdir = self._batch_dir(batch_id)
        for name in storage.list_subdirs(self.spark, bdir):
            if storage.is_committed(self.spark, f"{bdir}/{name}"):
                return f"{bdir}/{name}"
        return None

    def committed_batches(self) -> list[tuple[int, str]]:
        out = []
        for name in storage.list_subdirs(self.spark, self.path):
            if name.startswith("batch="):
                attempt = self.committed_attempt(int(name.split("=", 1)[1]))
                if attempt is not None:
                    out.append((int(name.split("=", 1)[1]), attempt))
        return sorted(out)

    def latest(self, before: int | None = None) -> str | None:
        """Path of the newest committed version, optionally older than batch ``before``."""
        found = [p for b, p in self.committed_batches() if before is None or b < before]
        return found[-1] if found else None

    def read_latest(self, before: int | None = None) -> DataFrame | None:
        path = self.latest(before)
        return None if path is None else self.spark.read.parquet(path)

    def read_all(self, before: int | None = None) -> DataFrame | None:
        """All committed versions together (for append-style tables)."""
        paths = [p for b, p in self.committed_batches() if before is None or b < before]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if self.committed_attempt(batch_id) is not None:
            return False
        df.write.mode("errorifexists").option("compression", storage.CODEC).parquet(f"{self._batch_dir(batch_id)}/attempt={uuid.uuid4().hex[:12]}")
        return True
