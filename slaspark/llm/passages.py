"""Removal of passages that repeat across a corpus.

Every run of ``window`` words gets a Rabin-Karp hash.  The distinct hashes of each
block of documents are compared across blocks; a window that also starts earlier
in the corpus is a repeat, and overlapping repeats merge into maximal intervals
of words to remove.  The first occurrence of each passage stays.

Windows are told apart by 64-bit hashes: among n distinct windows, about
n * n / 2**65 pairs are expected to be taken for equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaspark.llm.blocks import BLOCK, BLOCK_BYTES, by_range, in_order, key_ranges, pack, unpack, with_blocks
from slaspark.llm.words import Words, find_words

WINDOW = 20


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which starts earlier too.

    Earlier means a smaller id, or an earlier word of the same document.  Windows are
    judged on the texts as given.  Returns the input columns, with ``text`` less those
    words and the white space after each, plus ``n_words``, ``n_removed`` and
    ``removed``, the intervals (first word, words) taken out.  Everything else in a text
    stays as it is, line breaks and indentation included.  Input columns of those three
    names are replaced.  Null and empty texts stay so, as do texts shorter than a window.
    Ids may be numbers or text.  Rows that share an id are taken in the order of their
    texts, null ids first.
    """
    added = T.StructType.fromDDL("n_words long, n_removed long, removed array<struct<first:long,words:long>>")
    dealt, n_ranges = with_blocks(docs.drop(*added.names), doc_id, text, block_bytes)
    out_schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in docs.schema if f.name not in added.names), *added])

    def windows(table: pa.Table) -> tuple[pa.Table, Words, np.ndarray, np.ndarray]:
        table = in_order(table, doc_id, text)
        words = find_words(table[text])
        return table, words, *words.windows(words.hashes(), window)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        keys = np.unique(windows(table.select([doc_id, text]))[3])
        cuts = key_ranges(keys, n_ranges)
        sent = [pack(keys[a:b]) for a, b in zip(cuts, cuts[1:])]
        return pa.table({"range": pa.array(range(n_ranges), pa.int32()), "block": pa.array([key[0].as_py()] * n_ranges, pa.int32()), "keys": pa.array(sent, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        sent = [unpack(x.as_py()) for x in table["keys"]]
        repeated = np.ones(sum(map(len, sent)), dtype=bool)
        repeated[np.unique(np.concatenate(sent), return_index=True)[1]] = False
        cuts = np.cumsum([0, *map(len, sent)])
        bits = [np.packbits(repeated[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.table({"range": table["range"], "block": table["block"], "n": pa.array(np.diff(cuts)), "repeated": pa.array(bits, pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, words, begin, keys = windows(table.drop([BLOCK]))
        answers = by_range(answers)
        elsewhere = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n.as_py()) for x, n in zip(answers["repeated"], answers["n"])]
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        repeat = np.concatenate([np.zeros(0, np.uint8), *elsewhere]).astype(bool)[which] | (first[which] != np.arange(len(keys)))
        cover = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(cover, begin[repeat], 1)
        np.add.at(cover, begin[repeat] + window, -1)
        gone = np.cumsum(cover[:-1]) > 0
        out = table.set_column(table.column_names.index(text), text, without_words(table[text], words, gone))
        total = np.concatenate([[0], np.cumsum(gone)])
        out = out.append_column("n_words", pa.array(words.counts))
        out = out.append_column("n_removed", pa.array(np.diff(total[words.first])))
        return out.append_column("removed", _intervals(words, gone)).select(out_schema.names)

    asked = dealt.select(doc_id, text, BLOCK).groupBy(BLOCK).applyInArrow(ask, "range int, block int, keys binary")
    answers = asked.groupBy("range").applyInArrow(answer, "range int, block int, n long, repeated binary")
    return dealt.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(remove, out_schema)


def without_words(texts: pa.ChunkedArray, words: Words, gone: np.ndarray) -> pa.ChunkedArray:
    """The texts without some of their words and the white space that follows each of those."""
    upto, doc = words.ends.copy(), words.doc
    followed = np.flatnonzero(doc[1:] == doc[:-1])
    upto[followed] = words.starts[followed + 1]
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    edge[words.starts[gone]] += 1
    edge[upto[gone]] -= 1
    kept = np.cumsum(edge[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
    data = pa.Array.from_buffers(pa.large_string(), len(words.counts), [None, pa.py_buffer(offsets), pa.py_buffer(words.data[kept])])
    return pc.if_else(texts.is_valid(), data.cast(pa.string()), None)


def _intervals(words: Words, gone: np.ndarray) -> pa.Array:
    doc = words.doc
    new = gone.copy()
    new[1:] &= ~gone[:-1] | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    size = np.bincount(np.cumsum(new)[gone] - 1, minlength=len(first)).astype(np.int64)
    offsets = np.searchsorted(first, words.first).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(first - words.first[doc[first]]), pa.array(size)], ["first", "words"])
    return pa.ListArray.from_arrays(pa.array(offsets), rows)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing the corpus's repeated passages leaves of each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"), "removed")
