"""Toxicity of texts by their nearest labelled examples.

A text is a TF-IDF vector over all words of the examples.  A word's weight grows with the
evidence that it marks toxic examples, so that a few insults count for more than the
topic of a long text.  The nearest examples by cosine are found exactly in an inverted
index whose postings lie in blocks of alike examples; a block whose largest weights cannot
reach the nearest examples found so far is passed over.  The examples vote, the nearer the
more, and are returned as evidence.  A first vote without some of the examples tells, on
those, how likely a text with such a vote is toxic, which is its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaspark.llm.words import NOT_ALPHANUMERIC, find_words, slices
from slaspark.sources.storage import stored

#: The model learns from at most this many labelled rows, those with the least hashes of their ids.
MAX_EXAMPLES = 10_000
#: One in this many examples calibrates the votes of the others.
ASIDE = 5
#: How firmly the calibration holds on to the votes themselves where examples are few.
PULL = 1.0
#: Log-likelihood ratio at which a word's weight is twice its inverse document frequency.
TELLING = 8.0
#: Nearest examples that vote, and how many are returned.
NEAREST, SHOWN = 15, 3
#: Examples per block of the index, and postings from which a block also holds a word's weights in all its examples.
BLOCK_ROWS, MANY = 2048, 200
#: Cosines that differ by less are ties.
TIE = 1e-6
#: Bytes of text whose words are taken at once.
TEXT_BYTES = 2 << 20
#: Weight of the share of toxic examples in every vote.
PRIOR = 0.5


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of each text: hash, text and how often."""
    words = find_words(texts, lower=True, separators=NOT_ALPHANUMERIC)
    keys, which = np.unique(words.hashes(), return_inverse=True)
    pairs, n = np.unique(words.doc * len(keys) + which, return_counts=True)
    return keys[pairs % max(1, len(keys))], pairs // max(1, len(keys)), n


def count_terms(examples: DataFrame) -> pa.Table:
    """In how many toxic examples and in how many of all each word occurs; bounded, as the examples are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column="__text", size=TEXT_BYTES):
                keys, docs, _ = _terms(part.column("__text"))
                toxic = part.column("__toxic").to_numpy(zero_copy_only=False)[docs]
                keys, which = np.unique(keys, return_inverse=True)
                hits = np.bincount(which, weights=toxic, minlength=len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(hits), pa.array(np.bincount(which, minlength=len(keys)))], names=["term", "toxic", "n"])

    counted = examples.select("__text", "__toxic").mapInArrow(count, "term long, toxic long, n long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).toArrow()


def term_weights(toxic: np.ndarray, n: np.ndarray, all_toxic: int, total: int) -> np.ndarray:
    """Inverse document frequencies, raised for words that toxic examples have more often than chance allows."""
    share = all_toxic / max(1, total)
    clean, expected = n - toxic, n * share
    with np.errstate(divide="ignore", invalid="ignore"):
        part = lambda seen, chance: np.where(seen > 0, seen * np.log(seen / chance), 0.0)
        evidence = np.where(toxic > expected, 2 * (part(toxic, expected) + part(clean, n - expected)), 0.0)
    return (np.log((1 + total) / (1 + n)) + 1) * (1 + evidence / TELLING)


class Vectors:
    """TF-IDF vectors of unit length over the words of the examples; other words are left out."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.weights = keys[order], weights[order]

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each text's terms begin and end, and all term numbers and weights."""
        keys, docs, n = _terms(texts)
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        at, docs, n = at[known], docs[known], n[known]
        weights = (1 + np.log(n)) * self.weights[at]
        lengths = np.sqrt(np.bincount(docs, weights=weights**2, minlength=len(texts)))
        return np.searchsorted(docs, np.arange(len(texts) + 1)), at, weights / lengths[docs]


def ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the half-open ranges, one range after the other, and the range of each."""
    n = end - begin
    which = np.repeat(np.arange(len(n)), n)
    return np.arange(len(which)) + (begin - (np.cumsum(n) - n))[which], which


class NearestExamples:
    """An inverted index of labelled vectors with the largest weight of each term in each block."""

    def __init__(self, edges: np.ndarray, terms: np.ndarray, weights: np.ndarray, toxic: np.ndarray, ids: list, n_terms: int):
        row = np.repeat(np.arange(len(toxic)), np.diff(edges))
        # Examples are ordered by the most common of their words.  That puts those of one
        # language into the same blocks, which keeps the blocks' largest weights telling.
        common = np.bincount(terms, minlength=n_terms)[terms] * (n_terms + 1) + terms
        first = np.zeros(len(toxic), np.int64)
        np.maximum.at(first, row, common)
        order = np.argsort(first, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.toxic, self.ids = toxic[order].astype(np.float64), [ids[i] for i in order]
        self.prior = float(toxic.mean()) if len(toxic) else 0.0
        self.blocks = -(-len(toxic) // BLOCK_ROWS)
        entry = place[row]
        cell = terms * self.blocks + entry // BLOCK_ROWS
        by_cell = np.argsort(cell, kind="stable")
        cell = cell[by_cell]
        self.entry, self.weight = (entry % BLOCK_ROWS)[by_cell].astype(np.int32), weights[by_cell].astype(np.float32)
        # Most words occur in few blocks, so only cells with postings are kept.
        begins = np.flatnonzero(np.diff(cell, prepend=-1))
        self.begins = np.append(begins, len(cell)).astype(np.int32)
        self.block = (cell[begins] % max(1, self.blocks)).astype(np.int32)
        self.largest = np.maximum.reduceat(self.weight, begins) if len(begins) else self.weight
        self.cells = np.searchsorted(cell[begins], np.arange(n_terms + 1) * self.blocks).astype(np.int32)
        common = np.flatnonzero(np.diff(self.begins) >= MANY)
        self.full_row = np.full(len(begins), -1, np.int32)
        self.full_row[common] = np.arange(len(common))
        self.full = np.zeros((len(common), BLOCK_ROWS), np.float32)
        at, which = ranges(self.begins[common], self.begins[common + 1])
        self.full[which, self.entry[at]] = self.weight[at]

    def cosines(self, block: int, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The cosines with all examples of a block, from its cells for the text's words."""
        size = min(BLOCK_ROWS, len(self.toxic) - block * BLOCK_ROWS)
        rows = self.full_row[cells]
        few = rows < 0
        at, which = ranges(self.begins[cells[few]], self.begins[cells[few] + 1])
        out = np.bincount(self.entry[at], weights=weights[few][which] * self.weight[at], minlength=size).astype(np.float64)
        return out + (weights[~few].astype(np.float32) @ self.full[rows[~few]])[:size]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples, all ties with the last included, and their cosines."""
        cells, which = ranges(self.cells[terms], self.cells[terms + 1])
        weights, blocks = weights[which], self.block[cells]
        bounds = np.bincount(blocks, weights=weights * self.largest[cells], minlength=self.blocks)
        found, cosines, least = np.zeros(0, int), np.zeros(0), -1.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] < least - TIE:
                break
            own = blocks == block
            scores = self.cosines(block, cells[own], weights[own])
            near = np.flatnonzero(scores >= least - TIE)
            found, cosines = np.concatenate([found, block * BLOCK_ROWS + near]), np.concatenate([cosines, scores[near]])
            if len(found) > k:
                least = np.partition(cosines, len(cosines) - k)[len(cosines) - k]
                found, cosines = found[cosines >= least - TIE], cosines[cosines >= least - TIE]
        order = np.argsort(-cosines, kind="stable")
        return found[order], cosines[order]

    def vote(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, list[dict]]:
        """The share of toxic examples among the nearest, each weighted by its nearness, and the first of them.

        Without a word in common with any example the share is that of all examples.
        """
        if not len(terms):
            return self.prior, []
        found, cosines = self.search(terms, weights)
        near = 1 / (0.05 + np.clip(1 - cosines, 0, 1))
        share = ((near * self.toxic[found]).sum() + PRIOR * self.prior) / (near.sum() + PRIOR)
        return float(share), [{"id": self.ids[i], "cosine": float(c), "toxic": bool(self.toxic[i])} for i, c in zip(found[:SHOWN], cosines)]


def fit_calibration(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns a vote's log-odds into those of being toxic.

    As in Platt's method, the targets stay short of 0 and 1, so that few examples cannot make it certain.
    """
    positive, negative = toxic.sum(), (1 - toxic).sum()
    if not positive or not negative:
        return 1.0, 0.0
    x = np.stack([log_odds(votes), np.ones(len(votes))])
    target = np.where(toxic > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -30, 30)))
        gradient = x @ (p - target) + PULL * (fit - [1.0, 0.0])
        step = np.clip(np.linalg.solve((x * (p * (1 - p))) @ x.T + PULL * np.eye(2), gradient), -1, 1)
        fit = fit - step
        if np.abs(step).max() < 1e-9:
            break
    return max(float(fit[0]), 0.0), float(fit[1])


def log_odds(share: np.ndarray | float) -> np.ndarray | float:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def kept_aside(doc_id: str) -> Column:
    """Whether an example calibrates the votes."""
    return F.pmod(F.xxhash64(F.lit("aside"), F.col(doc_id)), F.lit(ASIDE)) == 0


def labelled_examples(docs: DataFrame, labels: DataFrame, learn: Column | None, doc_id: str, text: str, label: str, max_examples: int) -> DataFrame:
    """Distinct texts with a label: ``__id``, ``__text``, ``__toxic`` and whether they calibrate (``__aside``)."""
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull() & (F.lit(True) if learn is None else learn))
    known = known.groupBy(doc_id).agg(F.max(F.col(label).cast("int")).alias("__toxic")).orderBy(F.xxhash64(doc_id), doc_id).limit(max_examples)
    examples = docs.select(F.col(doc_id), F.coalesce(text, F.lit("")).alias("__text")).join(F.broadcast(known), doc_id)
    examples = examples.groupBy(F.col(doc_id).alias("__id"), "__toxic").agg(F.min("__text").alias("__text"))
    # Copies are one example, or the words of a text copied often would seem to tell.
    examples = examples.groupBy("__text").agg(F.max("__toxic").alias("__toxic"), F.min("__id").alias("__id"))
    return stored(examples.withColumn("__aside", kept_aside("__id")), "toxicity")


def index_examples(examples: DataFrame) -> tuple[Vectors, NearestExamples]:
    """Weigh the words of the examples and index their vectors."""
    counts = count_terms(examples)
    total, all_toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("__toxic"), F.lit(0))).first()
    term, toxic, n = (counts[c].to_numpy() for c in ("term", "toxic", "n"))
    vectors = Vectors(term.astype(np.int64).view(np.uint64), term_weights(toxic, n, all_toxic, total))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column="__text", size=TEXT_BYTES):
                edges, terms, weights = vectors.of(part.column("__text"))
                lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values)) for values in (terms, weights)]
                yield pa.RecordBatch.from_arrays([part.column("__id"), part.column("__toxic"), *lists], names=["id", "toxic", "terms", "weights"])

    schema = T.StructType([T.StructField("id", examples.schema["__id"].dataType), *T.StructType.fromDDL("toxic int, terms array<long>, weights array<double>")])
    rows = examples.select("__id", "__toxic", "__text").mapInArrow(weigh, schema).orderBy("id").toArrow().combine_chunks()
    flat = lambda column: np.concatenate([np.zeros(0), *(chunk.flatten().to_numpy() for chunk in rows[column].chunks)])
    sizes = np.concatenate([np.zeros(0, int), *(np.diff(chunk.offsets.to_numpy()) for chunk in rows["terms"].chunks)])
    edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return vectors, NearestExamples(edges, flat("terms").astype(np.int64), flat("weights"), rows["toxic"].to_numpy().astype(np.int64), rows["id"].to_pylist(), len(vectors.keys))


def votes(model: tuple[Vectors, NearestExamples], texts: pa.Array) -> Iterator[tuple[float, list[dict]]]:
    vectors, index = model
    edges, terms, weights = vectors.of(texts)
    return (index.vote(terms[a:b], weights[a:b]) for a, b in zip(edges, edges[1:]))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """The input rows with ``score`` (0 to 1) and ``evidence``, the nearest examples.

    ``labels`` holds ``doc_id`` and ``label`` (1: toxic); ``learn``, a condition on
    ``doc_id``, says which of them may be learned from.  Of those, up to ``max_examples``
    are used.  An id labelled twice counts as toxic if one label says so, and one text of a
    repeated id is learned from; null ids and labels are left out.  A null or empty text, or
    one without any word of the examples, is as likely toxic as a text with an average vote,
    and has no evidence.  Without examples every score is 0.  Input columns named ``score``
    or ``evidence`` are replaced.
    """
    examples = labelled_examples(docs, labels, learn, doc_id, text, label, max_examples)
    share = lambda model: F.pandas_udf(lambda texts: pd.Series([v for v, _ in votes(model.value, pa.array(texts))], dtype="float64"), "double")
    context = docs.sparkSession.sparkContext
    trial = context.broadcast(index_examples(examples.where("not __aside")))
    tried = examples.where("__aside").select(share(trial)("__text").alias("share"), "__toxic").toPandas()
    trial.destroy()
    slope, offset = fit_calibration(tried["share"].to_numpy(), tried["__toxic"].to_numpy())
    model = context.broadcast(index_examples(examples))

    id_type = docs.schema[doc_id].dataType
    rest = [f for f in docs.schema if f.name not in ("score", "evidence")]
    evidence = T.ArrayType(T.StructType([T.StructField("id", id_type), T.StructField("cosine", T.DoubleType()), T.StructField("toxic", T.BooleanType())]))
    out = T.StructType([*rest, T.StructField("score", T.DoubleType()), T.StructField("evidence", evidence)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = len(model.value[1].toxic) > 0
        for batch in batches:
            for part in slices(batch, column=text, size=TEXT_BYTES):
                shares, shown = zip(*votes(model.value, part.column(text)))
                scores = 1 / (1 + np.exp(-(slope * log_odds(np.array(shares)) + offset))) if learned else np.zeros(len(shares))
                of_id = pa.list_(pa.struct([("id", part.column(doc_id).type), ("cosine", pa.float64()), ("toxic", pa.bool_())]))
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in rest), pa.array(scores), pa.array(shown, of_id)], names=out.names)

    return docs.select(*[f.name for f in rest]).mapInArrow(score, out)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from four fifths of the labels, chosen by the checksum of the ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
