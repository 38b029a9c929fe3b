"""A table kept up to date by appending each micro-batch's changes.

A batch writes its own changes only, so its cost follows its size and not the
table's.  Readers resolve the changes, and every ``compact_every``-th batch writes the
whole resolved table, from which later reads start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slaspark.streaming.sinks import BatchVersionedTable

COMPACT_EVERY = 20


class ChangeTable:
    """Changes of a table by batch; ``resolve`` reduces several batches' changes to the rows in force.

    ``resolve`` must give the same rows in whatever order and however often it is applied.
    """

    def __init__(self, spark: SparkSession, path: str, resolve: Callable[[DataFrame], DataFrame], compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.batches = BatchVersionedTable(spark, path)
        self.resolve = resolve
        self.compact_every = compact_every

    def _compacts(self, batch_id: int) -> bool:
        return batch_id % self.compact_every == self.compact_every - 1

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Add a batch's changes, once: a replayed batch changes nothing."""
        if self.batches.committed_attempt(batch_id) is not None:
            return
        if self._compacts(batch_id):
            earlier = self.read(before=batch_id)
            changes = changes if earlier is None else self.resolve(earlier.unionByName(changes))
        self.batches.write(changes, batch_id)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The rows in force after all batches, or those before one; None without any."""
        found = [(batch, path) for batch, path in self.batches.committed_batches() if before is None or batch < before]
        start = max((batch for batch, _ in found if self._compacts(batch)), default=0)
        paths = [path for batch, path in found if batch >= start]
        return self.resolve(self.spark.read.parquet(*paths)) if paths else None
