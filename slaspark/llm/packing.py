"""Packing of documents into fixed windows that hold a set mixture of sources.

Every source is a queue of tokens, and each token falls due at a time that follows from
its place in the queue and the source's target share.  Windows take the tokens as they
fall due.  So every source keeps its share, however many there are; what is less than a
token of a window is carried to later ones, as in deficit round-robin.  When a queue runs
dry, the others share its part.  The tokens served before any window follow from the
targets alone, so each document's place is known without replaying the windows before
it, and partitions are packed on their own.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaspark.llm.words import slices
from slaspark.operators.joins import checked_broadcast
from slaspark.sources.storage import new_run_dir

WINDOW = 2048
END_ID = 1
#: A source with less than one token a window is served in runs of a window's size over this, not in single tokens.
RUNS = 32
#: Windows that are worked out at once, and how many numbers about them a task remembers.
BLOCK_WINDOWS, MEMORY_NUMBERS = 32, 8_000_000
#: Words whose ids a worker remembers, in about 200 MB.
MEMORY_WORDS = 1_000_000


class Mixture:
    """The order in which the tokens of all queues are served."""

    def __init__(self, totals: np.ndarray, targets: np.ndarray, window: int = WINDOW):
        self.totals, self.window = totals.astype(np.int64), window
        shares = np.maximum(targets, 1e-12)
        shares = shares / shares.sum()
        self.run = np.where(shares * window >= 1, 1, max(1, window // RUNS))
        self.rate = shares / self.run
        # Queues start at different times, spread evenly, or small ones would all be served at once.
        self.lead = np.arange(1, len(shares) + 1) * (5**0.5 - 1) / 2 % 1
        self.end = float(((self.totals / self.run + 2) / self.rate).max(initial=1))
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def due(self, times: np.ndarray) -> np.ndarray:
        """For each time the tokens of each queue that are due by then."""
        return np.minimum(self.totals, self.run * np.floor(times[:, None] * self.rate + self.lead)).astype(np.int64)

    def served(self, k: np.ndarray) -> np.ndarray:
        """For each k the tokens of each queue in the first k windows."""
        wanted = np.minimum(k * self.window, self.totals.sum())
        # Positive floats are ordered as their bits are, so halving ends at two neighbouring times.
        low, high = np.zeros(len(k), np.int64), np.full(len(k), self.end).view(np.int64)
        while (high - low > 1).any():
            middle = low + (high - low) // 2
            enough = self.due(middle.view(np.float64)).sum(axis=1) >= wanted
            low, high = np.where(enough, low, middle), np.where(enough, middle, high)
        before = self.due(low.view(np.float64))
        tied = self.due(high.view(np.float64)) - before
        room = (wanted - before.sum(axis=1))[:, None] - (np.cumsum(tied, axis=1) - tied)
        return before + np.clip(room, 0, tied)

    def block(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens served before each window of a block and after it, and where each queue begins in each window."""
        if at not in self.blocks:
            if len(self.blocks) * BLOCK_WINDOWS * len(self.totals) > MEMORY_NUMBERS:
                self.blocks.clear()
            served = self.served(at * BLOCK_WINDOWS + np.arange(BLOCK_WINDOWS + 1))
            quanta = np.diff(served, axis=0)
            self.blocks[at] = served, np.cumsum(quanta, axis=1) - quanta
        return self.blocks[at]

    def place(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int]]:
        """Where ``length`` tokens from position ``start`` of a queue go: (window, offset in it, tokens)."""
        end = start + length
        while start < end:
            # All that is due just before the token comes ahead of it.
            time = (start // self.run[queue] + 1 - self.lead[queue]) / self.rate[queue] * (1 - 1e-12)
            at = int(self.due(np.array([time])).sum()) // self.window // BLOCK_WINDOWS
            while self.block(at)[0][-1, queue] <= start:
                at += 1
            served, begins = self.block(at)
            mine = served[:, queue]
            k = int(np.searchsorted(mine, start, side="right")) - 1
            while start < end and k < BLOCK_WINDOWS:
                n = min(end, int(mine[k + 1])) - start
                if n:
                    yield at * BLOCK_WINDOWS + k, int(begins[k, queue]) + start - int(mine[k]), n
                start, k = start + n, k + 1


class WordTokenizer(dict):
    """Token ids of words by a tokenizer that never joins words across a space, made on first use.

    Most words of a corpus are repeats, and their ids are looked up instead of made anew.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # What the model is given for each Latin letter that stays one letter in lower case.
        normal = lambda letter: self.tokenizer.normalizer.normalize_str(letter)
        latin = [i for i in range(0x250) if chr(i).isalpha() and normal(chr(i)).isalpha() and normal(chr(i)) < "\u0250"]
        self.letters = {i: self.tokenizer.pre_tokenizer.pre_tokenize_str(normal(chr(i)))[0][0] for i in latin}
        marks = re.escape("".join(mark for mark in string.punctuation if mark != "_"))
        self.plain = re.compile(f"([{''.join(map(chr, self.letters))}]+)([{marks}]*)")

    def __missing__(self, word: str) -> bytes:
        found = self.plain.fullmatch(word)
        if not found:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif (letters := found[1].lower()) != word:  # letters and marks are tokenized apart
            self[word] = made = self[letters] + (self[found[2]] if found[2] else b"")
            return made
        else:
            ids = [token.id for token in self.tokenizer.model.tokenize(word.translate(self.letters))]
        self[word] = made = struct.pack(f"<{len(ids)}I", *ids)
        return made

    def encode(self, text: str) -> bytes:
        if len(self) > MEMORY_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, targets: dict[str, float] | None = None, doc_id: str = "doc_id", text: str = "text", source: str = "source", window: int = WINDOW
) -> DataFrame:
    """Pack all tokens of all documents into windows of ``window`` tokens; only the last may be shorter.

    ``targets`` gives sources their shares of each window (others share the rest as their sizes);
    without it every window holds the mixture of the whole corpus.  ``END_ID`` closes each
    document.  Returns a row per piece: ``doc_id``, ``source``, ``start``, ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.  A null
    or empty text is its end id alone; null is a source of its own; repeated rows are
    packed one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    id_field = T.StructField("doc_id", docs.schema[doc_id].dataType)
    stored = T.StructType([id_field, *T.StructType.fromDDL("source string, chunk int, before long, n long, ids binary")])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, before = TaskContext.get().partitionId(), {}
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                ids = [_tokenizer(tokenizer_file).encode(x or "") + end for x in part.column("text").to_pylist()]
                sources, sizes, starts = part.column("source").to_pylist(), [len(x) // 4 for x in ids], []
                for name, n in zip(sources, sizes):
                    starts.append(before.get(name, 0))
                    before[name] = starts[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), pa.array([chunk] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], names=stored.names
                )

    path = new_run_dir(spark, "packing") + "/tokens"
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    columns.mapInArrow(tokenize, stored).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(stored).parquet(path)

    sizes = tokens.groupBy("source", "chunk").agg(F.sum("n").alias("n"))
    sources = sizes.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "source").collect()
    names, totals = [row["source"] for row in sources], np.array([row["n"] for row in sources], dtype=np.int64)
    shares = totals / max(1, totals.sum())
    wanted = {i: targets[name] for i, name in enumerate(names) if name in (targets or {})}
    others = [i for i in range(len(shares)) if i not in wanted]
    shares[others] *= max(0, 1 - sum(wanted.values())) / max(1e-12, shares[others].sum())
    shares[list(wanted)] = list(wanted.values())
    mixture = Mixture(totals, shares, window)

    ahead = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    queues = F.broadcast(spark.createDataFrame([(name, i) for i, name in enumerate(names)], "s string, queue int"))
    begins = sizes.withColumn("begin", F.coalesce(F.sum("n").over(ahead), F.lit(0))).join(queues, F.col("source").eqNullSafe(F.col("s")))
    begins = checked_broadcast(begins.select("s", F.col("chunk").alias("c"), "queue", "begin"))
    placed = tokens.join(begins, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
    pieces = T.StructType([id_field, *T.StructType.fromDDL("source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _tokenizer.cache_clear()  # all texts are tokenized by now
        for batch in batches:
            row, out = [], []
            for i, (number, begin, n, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("queue", "begin", "n", "ids")))):
                start = 0
                for sequence, offset, length in mixture.place(number, begin, n):
                    row.append(i)
                    out.append((start, length, ids[4 * start : 4 * (start + length)], n, sequence, offset))
                    start += length
            kept = [batch.column(c).take(pa.array(row, pa.int64())) for c in ("doc_id", "source")]
            values = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(v, pa.binary() if name == "ids" else pa.int64()) for v, name in zip(values, pieces.names[2:]))], names=pieces.names)

    return placed.select("doc_id", "source", "queue", (F.col("begin") + F.col("before")).alias("begin"), "n", "ids").mapInArrow(cut, pieces)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into windows of 2048 tokens; ids come as checksums.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
