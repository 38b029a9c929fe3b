"""Quality rules on what a text is made of.

Ordinary prose of a language has a typical mixture of letters, spaces, marks and symbols,
and its commonest words make up a typical share.  Both histograms are learned for each
language from the whole corpus.  A text is kept if it lies near those of some language,
by Jensen-Shannon distance.  Short texts have rough histograms, so guards on the length
leave them out of the comparison.  So are texts of languages with too few texts to learn
from: prose of a rare language may lie far from that of all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaspark.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words, find_words, mix, rolling_hashes, slices
from slaspark.sources.storage import stored

SYMBOLS = "#*$%&|<>"
#: Words that a text needs for a verdict on its characters, and on its common words.
MIN_WORDS, MIN_WORDS_FOR_COMMON = 50, 200
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.42
#: Common words of a language.
COMMON_WORDS = 50
#: Texts that make a stable reference; from fewer, more than about 2 % of good texts lie too far off.
MIN_TEXTS = 50

#: Character classes of UTF-8 bytes; -1 continues a character.
CLASSES = ("space", "lower", "upper", "digit", "mark", "symbol", "other")
_CLASS = np.full(256, 5)
for _number, _bytes in enumerate((b" \t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-")):
    _CLASS[list(_bytes)] = _number
_CLASS[0x80:0xC0], _CLASS[0xC0:] = -1, 6
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated_lines(words: Words) -> np.ndarray:
    """For each text the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([words.offsets[1:], breaks]))
    n = len(words.counts)
    doc = np.repeat(np.arange(n), _sums(words.data == 10, words.offsets) + 1)
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    keys = mix(rolling_hashes(words.data, starts, ends) ^ mix(doc.astype(np.uint64) + np.uint64(1)))[full]
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(doc[full][again], minlength=n)


def repeated_words(words: Words, window: int = 3) -> np.ndarray:
    """For each text the words that lie in a run of ``window`` words found twice or more in it."""
    begin, keys = words.windows(words.hashes(), window)
    keys = mix(keys ^ mix(words.doc[begin].astype(np.uint64) + np.uint64(1)))
    _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
    begin = begin[n[which] > 1]
    edge = np.zeros(len(words.starts) + 1, dtype=np.int64)
    edge[begin] += 1
    edge[begin + window] -= 1
    return _sums(np.cumsum(edge[:-1]) > 0, words.first)


def character_classes(words: Words) -> np.ndarray:
    """A row for each text with its characters of each class."""
    kind = _CLASS[words.data]
    doc = np.repeat(np.arange(len(words.counts)), np.diff(words.offsets))
    seen = kind >= 0
    return np.bincount(doc[seen] * len(CLASSES) + kind[seen], minlength=len(words.counts) * len(CLASSES)).reshape(-1, len(CLASSES))


def distance(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row's histogram from the reference's; 1 for empty rows."""
    p = rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / reference.sum(), p.shape)
    middle = (p + q) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / np.maximum(middle, 1e-300)), 0).sum(axis=1)
    return np.where(rows.sum(axis=1) > 0, np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1)), 1.0)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language with ``MIN_TEXTS`` texts: the mean character histogram, and hashes and shares of its common words.

    All words are counted, so the references do not depend on how the rows are partitioned.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                names = part.column("lang").dictionary_encode()
                own = names.indices.fill_null(-1).to_numpy(zero_copy_only=False)
                found, plain = find_words(part.column("text")), find_words(part.column("text"), lower=True, separators=NOT_ALPHANUMERIC)
                kinds, hashes, doc = character_classes(found), plain.hashes(), plain.doc
                shares = kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1)
                for i, name in enumerate(names.dictionary.to_pylist()):
                    mine = (own == i) & (found.counts >= MIN_WORDS)
                    keys, n = np.unique(hashes[mine[doc]], return_counts=True)
                    key = np.concatenate([np.arange(len(CLASSES) + 2), keys.view(np.int64)])
                    value = np.concatenate([shares[mine].sum(axis=0), [mine.sum(), n.sum()], n]).astype(np.float64)
                    is_word = np.arange(len(key)) >= len(CLASSES) + 2
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(key), pa.string()), pa.array(is_word), pa.array(key), pa.array(value)], names=["lang", "is_word", "key", "n"])

    source = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    sums = source.mapInArrow(count, "lang string, is_word boolean, key long, n double").groupBy("lang", "is_word", "key").agg(F.sum("n").alias("n"))
    ranked = sums.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "key")))
    # The few rows that are no words all rank as high; a plain limit lets every task rank its own rows first.
    rows = stored(ranked.where(F.col("rank") <= COMMON_WORDS), "text-quality")
    known = rows.where(~F.col("is_word") & (F.col("key") == len(CLASSES)) & (F.col("n") >= MIN_TEXTS)).select("lang")
    rows = rows.join(F.broadcast(known), "lang").collect()
    out = {}
    for name in sorted({row["lang"] for row in rows}):
        kinds = {row["key"]: row["n"] for row in rows if row["lang"] == name and not row["is_word"]}
        words = sorted((row["key"] % (1 << 64), row["n"]) for row in rows if row["lang"] == name and row["is_word"])
        shares = np.array([n for _, n in words]) / max(1, kinds[len(CLASSES) + 1])
        out[name] = (np.array([kinds[i] for i in range(len(CLASSES))]), np.array([k for k, _ in words], np.uint64), np.append(shares, max(0, 1 - shares.sum())))
    return out


def judge_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts, distances and a verdict for every row.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``character_distance`` and
    ``word_distance`` (from the nearest language).  A text fails the base rules with under
    50 words, or if over half of its words lie in repeated runs of three.  Null and empty
    texts have no words and fail.  The base rules decide alone on texts without a language,
    or of one with too few texts for a reference.
    Rows are judged one by one; other columns are ignored.
    """
    references = language_references(docs, text, lang)
    schema = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType)])
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("kept", "boolean").add("character_distance", "double").add("word_distance", "double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, plain = find_words(part.column("text")), find_words(part.column("text"), lower=True, separators=NOT_ALPHANUMERIC)
                n, kinds, hashes, doc = words.counts, character_classes(words), plain.hashes(), plain.doc
                chars = _sums(~WHITE_SPACE[words.data] & (_CLASS[words.data] >= 0), words.offsets)
                repeats = repeated_words(words)
                near, by_class, by_word = np.full(len(n), np.inf), np.zeros(len(n)), np.zeros(len(n))
                for reference, keys, shares in references.values():
                    at = np.searchsorted(keys, hashes)
                    at[at == len(keys)] = 0
                    at = np.where(keys[at] == hashes, at, len(keys)) if len(keys) else at
                    counts = np.bincount(doc * len(shares) + at, minlength=len(n) * len(shares)).reshape(len(n), -1)
                    a, b = distance(kinds, reference), distance(counts, shares)
                    worst = np.maximum(a / MAX_CHARACTER_DISTANCE, np.where(n >= MIN_WORDS_FOR_COMMON, b / MAX_WORD_DISTANCE, 0))
                    by_class, by_word = np.where(worst < near, a, by_class), np.where(worst < near, b, by_word)
                    near = np.minimum(near, worst)
                failed = (n < 50) | (100 * repeats > 50 * n)
                known = pc.is_in(part.column("lang"), pa.array(list(references), pa.string())).to_numpy(zero_copy_only=False)
                kept = ~failed & ((near <= 1) | (n < MIN_WORDS) | ~known)
                values = (n, chars, _sums(_SYMBOL[words.data], words.offsets), repeated_lines(words), repeats, failed, kept, by_class, by_word)
                yield pa.RecordBatch.from_arrays([part.column(doc_id), *map(pa.array, values)], names=schema.names)

    return docs.select(F.col(doc_id), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).mapInArrow(judge, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts for all documents."""
    return judge_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
