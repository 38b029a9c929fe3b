"""Aligns the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes into intervals.  All intervals of a batch, of either
tokenizer, are sorted by their start, and the running maximum of their ends is kept.
Where a start reaches that maximum, both tokenizers cut, so a new group begins.  Within a
group, tokens whose intervals overlap are linked.

How well a link is supported follows from the whole corpus: in how many documents its two
ids are linked.  The same two ids meet again and again, so each document sends its
distinct pairs only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaspark.llm.words import slices, text_bytes
from slaspark.operators.joins import dimension_join
from slaspark.sources.storage import stored

#: Bytes of text that are tokenized at once.
BATCH_BYTES = 1 << 20
#: Memory for the ids of words that a worker has met, roughly in bytes.
MEMORY_BYTES = 100_000_000
#: Where texts are cut into words: before a single space between two other characters.
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
#: What follows an id in the text form of the groups: an id of the same tokenizer, of the other one, of the next group, or nothing.
MARKS = (",", "|", ";", "")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes, in order, are written as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A), a piece tokenizer (B), and the bytes that their ids stand for."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        alphabet = byte_alphabet()
        tokens = (self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size()))
        self.a_bytes = self._table(bytes(alphabet.get(c, 0) for c in token) for token in tokens)
        tokens = ((self.b.is_byte(i), self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))
        self.b_bytes = self._table(bytes([int(piece[3:-1], 16)]) if byte else piece.replace("\u2581", " ").encode() for byte, piece in tokens)
        if any("\u2581" in piece.lstrip("\u2581") for piece in map(self.b.id_to_piece, range(self.b.vocab_size()))):
            raise ValueError(f"{pieces} has pieces that reach across spaces, which this alignment does not support")
        self._forget()
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        self.written = pa.array([f"{i}{mark}" for mark in MARKS for i in range(self.ids)], pa.large_string())

    @staticmethod
    def _table(values: Iterator[bytes]) -> pa.Array:
        return pa.array(list(values), pa.large_binary()).view(pa.large_string())

    def _forget(self) -> None:
        """Words that were met are numbered; their ids by A and by B lie one after the other."""
        self.numbers: dict[str, int] = {}
        self.known = [(np.zeros(0, np.int32), np.zeros(1, np.int64)) for _ in "ab"]
        self.memory = 0

    def _learn(self, new: list[str]) -> None:
        by_a = [x.ids for x in self.a.encode_batch_fast(new, add_special_tokens=False)]
        # B puts a space before what it reads, so the word's own is left out.
        by_b = self.b.encode([word[1:] for word in new], num_threads=1)
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        for side, ids in enumerate((by_a, by_b)):
            flat, edges = self.known[side]
            more = np.fromiter(chain.from_iterable(ids), np.int32)
            self.known[side] = np.concatenate([flat, more]), np.concatenate([edges, edges[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)])
        self.memory += sum(150 + 10 * len(word) for word in new)

    def encode_words(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """All ids and the number of each text's, by A and by B.

        Neither tokenizer joins anything across a single space between two other characters,
        and most words of a corpus are repeats, whose ids are looked up.
        """
        if self.memory > MEMORY_BYTES:
            self._forget()
        words = [_BEFORE_WORD.split(text) for text in texts]
        self._learn(list(set(chain.from_iterable(words)) - self.numbers.keys()))
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        of_text = edges_of([len(x) for x in words])
        out = []
        for flat, edges in self.known:
            begin, n = edges[number], edges[number + 1] - edges[number]
            at = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
            out.append((flat[at].astype(np.int64), np.diff(edges_of(n)[of_text])))
        return out

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """All ids and the number of each text's, by A and by B; none where they do not spell a space and the text."""
        strings = texts.fill_null("").to_pylist()
        found = self.encode_words([" " + x for x in strings])
        spelled = zip(strings, *(joined(*ids, table) for ids, table in zip(found, (self.a_bytes, self.b_bytes))))
        whole = np.array([x != "" and by_a == by_b == b" " + x.encode() for x, by_a, by_b in spelled], bool)
        return [(ids[np.repeat(whole, sizes)], sizes * whole) for ids, sizes in found]


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def edges_of(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)


def joined(ids: np.ndarray, sizes: np.ndarray, table: pa.Array) -> Iterator[bytes]:
    """The bytes that each text's ids spell."""
    data, offsets = text_bytes(table.take(pa.array(ids)))
    edges = offsets[edges_of(sizes)]
    return (data[i:j].tobytes() for i, j in zip(edges, edges[1:]))


def align_batch(texts: pa.Array, pair: TokenizerPair) -> dict[str, pa.Array]:
    """The counts, groups and links of each text."""
    (a, n_a), (b, n_b) = pair.encode(texts)
    ids = np.concatenate([a, b])
    sizes = [np.diff(text_bytes(t)[1])[x] for t, x in ((pair.a_bytes, ids[: n_a.sum()]), (pair.b_bytes, ids[n_a.sum() :]))]
    # Both tokenizers spell the same bytes, so the texts' intervals can follow one another.
    ends = np.concatenate([np.cumsum(x) for x in sizes])
    starts = ends - np.concatenate(sizes)
    side = np.repeat([0, 1], [n_a.sum(), n_b.sum()])
    doc = np.concatenate([np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b)])

    order = np.lexsort((side, starts))
    ids, starts, ends, side, doc = (x[order] for x in (ids, starts, ends, side, doc))
    begins = np.ones(len(ids), bool)
    begins[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    # Each token but the first of its group overlaps the latest token of the other side.
    latest = [ids[np.maximum.accumulate(np.where(side == s, np.arange(len(ids)), 0))] for s in (0, 1)]
    keys = ((doc * pair.ids + latest[0]) * pair.ids + latest[1])[~begins] if len(ids) else ids
    keys, times = np.unique(keys, return_counts=True)
    links = pa.StructArray.from_arrays([pa.array((keys // pair.ids % pair.ids << 32) + keys % pair.ids), pa.array(times.astype(np.int32))], ["pair", "times"])
    link_edges = np.searchsorted(keys // pair.ids**2, np.arange(len(texts) + 1))

    group = np.cumsum(begins)
    by_side = np.argsort(2 * group + side, kind="stable")
    ids, side, doc, group = (x[by_side] for x in (ids, side, doc, group))
    mark = np.full(len(ids), MARKS.index(""))
    same_group = group[1:] == group[:-1]
    within = np.where(same_group, np.where(side[1:] == side[:-1], MARKS.index(","), MARKS.index("|")), MARKS.index(";"))
    mark[:-1] = np.where(doc[1:] == doc[:-1], within, mark[:-1])
    data, offsets = text_bytes(pair.written.take(pa.array(mark * pair.ids + ids)))
    written = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets[edges_of(n_a + n_b)]), pa.py_buffer(np.ascontiguousarray(data)))
    return {
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": pa.array(np.bincount(doc[np.flatnonzero(np.diff(group, prepend=0))], minlength=len(texts)).astype(np.int64)),
        "groups": written.cast(pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(link_edges, pa.int32()), links),
    }


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of each whole text by a byte-level tokenizer (A) and a piece tokenizer (B).

    ``byte_level`` and ``pieces`` are the paths of their files.  A reads a space and the
    text, as B puts a space before the text itself; strings that look like special tokens
    are ordinary text.  Returns for every row, repeated ids included: ``doc_id``, the tokens
    ``n_a`` and ``n_b``, ``n_groups``, ``groups`` (such as ``5,6|7;8|9,10``: the ids of A and
    of B in each group) and ``links`` (each distinct ``pair`` of overlapping ids, A's in the
    upper 32 bits, and how many ``times`` it occurs).  A null or empty text has no tokens,
    nor has one that either tokenizer changes.  Other columns are ignored.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(byte_level, pieces)
        for batch in batches:
            for part in slices(batch, size=BATCH_BYTES):
                columns = align_batch(part.column("text"), pair)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns.values()], names=["doc_id", *columns])

    columns = "n_a long, n_b long, n_groups long, groups string, links array<struct<pair:long,times:int>>"
    return source.mapInArrow(align, f"doc_id {id_type}, {columns}").withColumnRenamed("doc_id", doc_id)


def count_pairs(links: DataFrame) -> DataFrame:
    """In how many documents each ``pair`` is linked, and whether no other pair of its A id is in more."""
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    # An A id has at most as many pairs as the other vocabulary has ids.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "documents", (F.col("documents") == most).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add how well all rows of ``aligned`` support the links of each.

    ``n_links`` counts the links, ``n_best`` those whose pair is in the most documents of all
    pairs of its A id, ties included, and ``count_sum`` adds up the documents of every link's
    pair.  Rows without links have zeros.
    """
    aligned = stored(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-tokens")
    links = aligned.select("__row", F.inline("links"))
    rated = dimension_join(links, stored(count_pairs(links), "token-pairs"), "pair").groupBy("__row")
    sums = {"n_links": F.col("times"), "n_best": F.when(F.col("best"), F.col("times")).otherwise(0), "count_sum": F.col("times") * F.col("documents")}
    rated = rated.agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    columns = [c for c in aligned.columns if c not in ("__row", *sums)]
    return aligned.join(rated, "__row", "left").select(*columns, *[F.coalesce(rated[name], F.lit(0)).alias(name) for name in sums])


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies align in every document.

    ``tokenizers_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` and defaults to the folder ``TOKENIZER_DIR``.
    """
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rated = rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
