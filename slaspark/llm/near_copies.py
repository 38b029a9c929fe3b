"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text gives its set of shingles, MinHash samples of the set, and an odd sketch:
   a bitmap in which every sample flips one bit.  Two sketches' XOR counts the samples
   that differ.  Texts with equal sets are represented by one of them from here on.
2. Representatives that agree on a band of samples become candidates: each is linked to
   the least of its band, and linked candidates form clusters.
3. Within a cluster, pairs whose sketches differ too much for the threshold are passed
   over, and all others are compared on their full sets.  A cluster that is too large
   for one task is cut into blocks, and every pair of blocks is a task.

Candidates come from banding, which misses a pair at the threshold with a probability
of at most 1 in 85,000, unless other documents connect it.  The lower the similarity
asked for, the fewer samples make a band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaspark.llm.words import Words, find_words, mix, rolling_hashes, slices
from slaspark.operators.components import connected_components
from slaspark.sources.storage import stored

#: The chance that a pair at the threshold shares no band.
MISSED = 1 / 85_000
#: Samples in a band at most, and samples of a text unless bands of one sample need more.
MAX_ROWS, MAX_SAMPLES = 6, 150
SKETCH_BITS = 512
#: Shingles of a cluster, or of a pair of blocks, that one task compares.
TASK_SHINGLES = 1_000_000


def choose_bands(similarity: float) -> tuple[int, int]:
    """How many bands of how many samples find pairs of this similarity but for ``MISSED`` of them."""
    for rows in range(MAX_ROWS, 0, -1):
        bands = int(np.ceil(np.log(MISSED) / np.log1p(-np.clip(similarity, 0.01, 0.999) ** rows)))
        if bands * rows <= MAX_SAMPLES:
            break
    return bands, rows


def sample_factors(samples: int) -> np.ndarray:
    return mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; a text of fewer words is one shingle, an empty one none."""
    hashes = words.hashes()
    begin, shingles = words.windows(hashes, size)
    cuts = np.searchsorted(begin, words.first)
    whole = rolling_hashes(hashes, words.first[:-1], words.first[1:])
    for i, n in enumerate(words.counts):
        yield np.unique(shingles[cuts[i] : cuts[i + 1]]) if n >= size else whole[i : i + 1][: int(n)]


def minhash_samples(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (shingles[at : at + 512, None] * factors).min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray, factors: np.ndarray) -> bytes:
    bits = mix(samples + factors) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def sketch_limit(similarity: float) -> int:
    """Differing bits that sketches of sets at least this similar exceed less than once in 10**8."""
    samples = int(np.prod(choose_bands(similarity)))
    differing = samples * (1 - similarity) + 6 * np.sqrt(samples * similarity * (1 - similarity))
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    return int(expected + 2 * np.sqrt(expected)) + 1


def link_sets(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> np.ndarray:
    """Label each set with the first set it is connected to by links of ``percent`` similarity or more.

    A breadth-first search: each set found is compared with all that are not found yet.
    """
    label = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    mark = np.zeros(int(flat.max()) + 1, dtype=bool)
    limit = sketch_limit(percent / 100)
    left = np.arange(len(sets))
    for root in range(len(sets)):
        if label[root] >= 0:
            continue
        label[root] = root
        left = left[left != root]
        queue = [root]
        while queue and len(left):
            at = queue.pop()
            near = left[np.bitwise_count(sketches[left] ^ sketches[at]).sum(axis=1) <= limit]
            near = near[100 * np.minimum(sizes[near], sizes[at]) >= percent * np.maximum(sizes[near], sizes[at])]
            if not len(near):
                continue
            own = flat[begins[at] : begins[at] + sizes[at]]
            mark[own] = True
            n = sizes[near]
            edges = np.cumsum(n) - n
            both = np.add.reduceat(mark[flat[np.repeat(begins[near] - edges, n) + np.arange(n.sum())]].astype(np.int64), edges)
            mark[own] = False
            found = near[100 * both >= percent * (n + sizes[at] - both)]
            label[found] = root
            left = left[label[left] < 0]
            queue.extend(found.tolist())
    return label


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  Two documents
    are linked if their sets' intersection is at least ``percent`` of their union.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the least id of the group) and ``kept``
    (true for the document with that id).  Empty and null texts are linked with nothing.
    Rows with a null id are kept and linked with nothing; rows that share an id form one
    group.  Other columns are ignored.
    """
    n_bands, rows = choose_bands(percent / 100)
    factors = sample_factors(n_bands * rows)
    id_type = docs.schema[doc_id].dataType
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signature = T.StructType([T.StructField("doc_id", id_type), *T.StructType.fromDDL("n_shingles long, same binary, bands array<long>, sketch binary")])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1 << 21):
                sizes, same, bands, sketches = [], [], [], []
                for found in shingle_sets(find_words(part.column("text"), lower=True), shingle):
                    samples = minhash_samples(found, factors)
                    sizes.append(len(found))
                    same.append(np.array([len(found), found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)], np.uint64).tobytes())
                    bands.append(rolling_hashes(samples, np.arange(0, len(factors), rows), np.arange(rows, len(factors) + 1, rows)))
                    sketches.append(odd_sketch(samples, factors))
                keys = (np.concatenate(bands) + np.tile(np.arange(n_bands, dtype=np.uint64), len(sizes))).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * n_bands, pa.int32()), pa.array(keys))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), lists, pa.array(sketches, pa.binary())], names=signature.names)

    signed = stored(source.mapInArrow(sign, signature), "near-copies")
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("same")
    sets = stored(sets.agg(F.min("doc_id").alias("first"), F.min_by(F.struct("n_shingles", "bands", "sketch"), "doc_id").alias("of")), "near-copies")
    banded = sets.select("first", F.explode("of.bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("first").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "least")
    clusters = connected_components(banded.join(least, "band").where("first != least"), "first", "least")

    members = clusters.join(sets, clusters["node"] == sets["first"]).select("node", "component", F.col("of.n_shingles").alias("n"), F.col("of.sketch").alias("sketch"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") * 2 / TASK_SHINGLES).cast("int").alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, own).alias("a"), F.greatest(i, own).alias("b")))
    texts = source.join(members.join(blocks, "component"), source["doc_id"] == F.col("node"))
    texts = texts.select("node", "component", "sketch", "text", F.explode(tasks).alias("task")).select("*", "task.a", "task.b").drop("task")
    pair = T.StructType([T.StructField("node", id_type), T.StructField("linked", id_type)])

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        sets = [found for part in slices(table) for found in shingle_sets(find_words(part["text"], lower=True), shingle)]
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(sets), -1)
        label = link_sets(sets, sketches, percent)
        pa.default_memory_pool().release_unused()
        return pa.table({"node": table["node"], "linked": table["node"].take(pa.array(label))})

    links = texts.groupBy("component", "a", "b").applyInArrow(link, pair)
    groups = connected_components(links, "node", "linked")
    named = sets.join(groups, sets["first"] == groups["node"], "left").select("same", F.coalesce("component", "first").alias("component"))
    whole = signed.join(named, "same", "left").withColumn("component", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
    return whole.select(F.col("doc_id").alias(doc_id), "n_shingles", F.col("component").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 percent alike."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_copies(docs, shingle=3, percent=85)
