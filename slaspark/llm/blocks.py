"""Corpus-wide lookups between blocks of documents.

A question such as "where else does this window occur?" concerns every word of
the corpus.  Sending a row per word through a shuffle would cost more than the
text itself, so documents are dealt into blocks of similar size.  Each block
sends its distinct keys, sorted and cut into key ranges, as one binary value per
range.  One task per range compares the blocks and answers each block in the
order of the keys it sent.  A key that fills a third of the corpus is therefore
sent once per block, and no task holds more than one block or one key range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaspark.sources.storage import stored

#: Bytes of text per block; a task's memory is about 30 times this.
BLOCK_BYTES = 8 << 20
BLOCK = "__block"


def block_limits(docs: DataFrame, doc_id: str, text: str, block_bytes: int) -> list:
    """The least id of every block but the first, so that a block begins after every ``block_bytes`` of text.

    Texts are added up in the order of their ids: within each of several ranges of ids, and
    over the ranges before it.
    """
    sized = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "text-sizes")
    parts = sized.groupBy("part").agg(F.sum("size").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    earlier = F.sum("size").over(Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, -1))
    begins = sized.withColumn("earlier", F.coalesce(earlier, F.lit(0))).join(F.broadcast(parts), "part")  # a row for each range
    blocks = begins.groupBy(F.floor((F.col("before") + F.col("earlier")) / block_bytes).alias("block")).agg(F.min("id").alias("first"))
    return sorted({row["first"] for row in blocks.where("block > 0 and first is not null").collect()})


def with_blocks(docs: DataFrame, doc_id: str, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Deal documents into blocks of rising ids; returns them with ``__block``, and the number of blocks.

    A block holds ``block_bytes`` of text and at most one more id.  Ids may be numbers or
    text; null ids come first.
    """
    limits = block_limits(docs, doc_id, text, block_bytes)
    if not limits:
        return docs.withColumn(BLOCK, F.lit(0)), 1

    def block_of(ids: pa.Array) -> pa.Array:
        values = ids.fill_null(limits[0]).to_numpy(zero_copy_only=False)
        blocks = np.searchsorted(np.array(limits, dtype=values.dtype), values, side="right")
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, blocks).astype(np.int32))

    return docs.withColumn(BLOCK, F.arrow_udf(block_of, "int")(doc_id)), len(limits) + 1


def in_order(table: pa.Table, *columns: str) -> pa.Table:
    """The rows sorted by the columns, nulls first."""
    return table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in columns], null_placement="at_start"))


def pack(values: np.ndarray) -> bytes:
    """64-bit integers as bytes, highest bytes first of all values, which compresses well when sorted or small."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T[::-1]).tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)[::-1]
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


def key_ranges(keys: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` even ranges of the 64-bit keys begins and ends in sorted ``keys``."""
    limits = np.array([(i << 64) // n for i in range(1, n)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]]).astype(np.int64)


def by_range(table: pa.Table) -> pa.Table:
    """The answers to one block, in the order of its keys."""
    return table.sort_by("range")
