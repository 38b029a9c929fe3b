"""Scoring of texts with a word model learned from the corpus.

The model is a weighted backoff automaton.  Its states are the contexts seen in the
training texts: two words, one word, or none (the root).  A state has an arc for each
word that followed its context.  For all other words a failure arc leads, at a price, to
the state of the context without its first word; the root has an arc for every word.
Reading a text from left to right takes one arc a word, with the failures before it, and
adds up their log-probabilities.

The model grows with the corpus, so no task holds it whole: each block of documents asks
for the counts of just the runs of one to three words that it contains, and builds that
part of the automaton.  Which arc a word takes follows from the run of words that ends
there, so all steps of a block's texts are looked up in the finished table at once.

Words are told apart by 56 bits of their hashes and longer runs by 48.  Where two share
them their counts are added up, which raises the probability of a rare run a little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaspark.llm.blocks import BLOCK, by_range, key_ranges, pack, unpack, with_blocks
from slaspark.llm.words import find_words, mix

#: Added to each count of the root's arcs.
ROOT_ADDED = 0.1
#: Share of its probability that a state gives to its own arcs once it was seen often, by the words of its context.
ARC_SHARES = (0.5, 0.8)
#: Bytes of text per block; a task's memory is about 40 times this.
MODEL_BLOCK_BYTES = 6 << 20
_WORD, _LONG_RUN = np.uint64((1 << 64) - (1 << 8)), np.uint64((1 << 64) - (1 << 16))
_TRAIN = "__train"


def own_share(seen: np.ndarray, words: int) -> np.ndarray:
    """The share of a state's own arcs; the failure arc has the rest, and all of it for a context never seen."""
    return ARC_SHARES[words - 1] * seen / (seen + ARC_SHARES[words - 1])


def arcs_of(n: np.ndarray, state: np.ndarray, seen: np.ndarray, words: int, shorter: np.ndarray) -> np.ndarray:
    """The probability of each run's last word after the others.

    ``n`` counts the runs, ``state`` is each one's context, ``seen`` counts the contexts, and
    ``shorter`` is what the failure arc leads to.
    """
    own = own_share(seen, words)[state]
    return own * n / np.maximum(seen[state], 1) + (1 - own) * shorter


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", block_bytes: int = MODEL_BLOCK_BYTES) -> DataFrame:
    """Log10-probability of every text under a model learned from the rows where ``train`` holds.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; one end
    token closes each text.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (the root's arcs alone) and
    ``score``.  A null or empty text is its end token alone.  Repeated rows are
    scored, and learned from, one by one; other columns are ignored.
    """
    source = docs.select(F.col(doc_id), F.col(text), F.coalesce(train, F.lit(False)).alias(_TRAIN))
    dealt, n_ranges = with_blocks(source, doc_id, text, block_bytes)
    # As many tasks as blocks, so that none has to sort much more than one block or range.
    dealt = dealt.repartition(n_ranges, BLOCK)
    schema = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType)])
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)

    def read(table: pa.Table):
        """The tokens of each text, the distinct runs of 1, 2 and 3, and the run of each length that ends at each token.

        A run that would begin before its text has the number of runs, which is no run's.
        """
        found = find_words(table[text], lower=True)
        words, word = np.unique(found.hashes() & _WORD, return_inverse=True)
        sizes = found.counts + 1
        # The end of a text is a word of its own, numbered after all others.
        token = np.insert(word, found.first[1:], len(words))
        place = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = mix(np.append(words, np.uint64(0))[token])
        runs, ending, longer = [words], [token], np.append(words, np.uint64(0))[token]
        for n in (1, 2):
            longer = np.concatenate([longer[:1], mix(longer[:-1] * np.uint64(3) + hashes[1:])])
            keys, which = np.unique(longer[place >= n] & _LONG_RUN, return_inverse=True)
            at = np.full(len(token), len(keys))
            at[place >= n] = which
            runs.append(keys)
            ending.append(at)
        return sizes, runs, ending

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        sizes, runs, ending = read(table)
        learn = table[_TRAIN].to_numpy()
        row = np.repeat(learn, sizes)
        fixed = lambda value: pa.array([value] * n_ranges, pa.int64())
        out = {"range": pa.array(range(n_ranges), pa.int64()), "block": fixed(key[0].as_py()), "texts": fixed(int(learn.sum()))}
        for n, (keys, at) in enumerate(zip(runs, ending), 1):
            cuts = key_ranges(keys, n_ranges)
            counts = np.bincount(at, weights=row, minlength=len(keys) + 1)
            for name, values in ((f"runs{n}", keys), (f"n{n}", counts)):
                out[name] = pa.array([pack(values[i:j]) for i, j in zip(cuts, cuts[1:])], pa.binary())
        return pa.table(out)

    def answer(table: pa.Table) -> pa.Table:
        out = {name: table[name] for name in ("range", "block")}
        fixed = lambda value: pa.array([int(value)] * table.num_rows, pa.int64())
        out["texts"] = fixed(np.sum(table["texts"].to_numpy()))
        for n in (1, 2, 3):
            sent = [unpack(x.as_py()) for x in table[f"runs{n}"]]
            _, which = np.unique(np.concatenate(sent), return_inverse=True)
            total = np.bincount(which, weights=np.concatenate([unpack(x.as_py()) for x in table[f"n{n}"]]))
            if n == 1:
                out |= {"tokens": fixed(total.sum()), "distinct": fixed((total > 0).sum())}
            cuts = np.cumsum([0, *map(len, sent)])
            out[f"n{n}"] = pa.array([pack(total[which[i:j]]) for i, j in zip(cuts, cuts[1:])], pa.binary())
        return pa.table(out)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = by_range(answers)
        sizes, runs, ending = read(table)
        texts = answers["texts"][0].as_py()
        total = sum(answers["tokens"].to_pylist()) + texts
        distinct = sum(answers["distinct"].to_pylist()) + (texts > 0)
        # A place behind the runs stands for none; for words it is the end of a text.
        seen = [np.append(np.concatenate([unpack(x.as_py()) for x in answers[f"n{n}"]]), last).astype(np.float64) for n, last in ((1, texts), (2, 0), (3, 0))]
        arcs = (seen[0] + ROOT_ADDED) / (total + ROOT_ADDED * (distinct + 1))
        base = arcs[ending[0]]
        taken = base.copy()
        for n in (1, 2):
            # One token for each run, to tell its context and the run without its first word.
            token = np.zeros(len(runs[n]), np.int64)
            inside = np.flatnonzero(ending[n] < len(runs[n]))
            token[ending[n][inside]] = inside
            arcs = arcs_of(seen[n][:-1], ending[n - 1][token - 1], seen[n - 1], n, arcs[ending[n - 1][token]])
            taken[inside] = arcs[ending[n][inside]]
            arcs = np.append(arcs, 0.0)
        begin = np.cumsum(sizes) - sizes
        add = lambda values: pa.array(np.add.reduceat(values, begin))
        return pa.table({
            doc_id: table[doc_id], "n_tokens": pa.array(sizes), "n_known": add((seen[0][ending[0]] > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(sizes), total)), "base_score": add(np.log10(base)), "score": add(np.log10(taken)),
        })

    sent = ", ".join(f"runs{n} binary, n{n} binary" for n in (1, 2, 3))
    asked = dealt.groupBy(BLOCK).applyInArrow(ask, f"range long, block long, texts long, {sent}")
    answers = asked.repartition(n_ranges, "range").groupBy("range").applyInArrow(answer, "range long, block long, texts long, tokens long, distinct long, n1 binary, n2 binary, n3 binary")
    answers = answers.withColumn("block", F.col("block").cast("int")).repartition(n_ranges, "block")
    return dealt.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from nine tenths of them, chosen by the checksum of their ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
