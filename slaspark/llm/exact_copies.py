"""Removal of documents whose texts are identical.

Texts are compared by SHA-256 digest.  A few texts may fill a large share of the
corpus, so those are handled first: a Misra-Gries summary finds the frequent
digests in bounded memory, an exact count confirms them, and the row that each
one keeps is broadcast, so their other copies never leave the map side.  All
other digests go through an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaspark.sources.storage import stored

#: Counters of the summary: digests with over 2 / COUNTERS of all rows are always found.
COUNTERS = 1000


def digest(text: str) -> Column:
    """SHA-256 of a text in UTF-8, as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def frequent_copies(digests: DataFrame, doc_id: str, counters: int = COUNTERS) -> DataFrame:
    """The frequent values of ``__digest`` with their exact ``__size`` and largest id ``__keep``.

    At most ``counters`` rows: each partition's summary undercounts a digest by at most
    1 / counters of its rows, and only digests still above that share in total are kept.
    """

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            held.update(Counter(batch.column(0).to_pylist()))
            if len(held) > counters:
                least = sorted(held.values(), reverse=True)[counters]
                held = Counter({k: n - least for k, n in held.items() if n > least})
        yield pa.RecordBatch.from_pydict({"__digest": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

    rows = digests.count()
    found = digests.select("__digest").mapInArrow(summary, "__digest string, n long").groupBy("__digest").agg(F.sum("n").alias("n"))
    found = found.where(F.col("n") * counters > rows).select("__digest")
    return digests.join(F.broadcast(found), "__digest").groupBy("__digest").agg(F.count(F.lit(1)).alias("__size"), F.max(doc_id).alias("__keep"))


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """For every row the id that its text keeps, which is the largest of those with equal texts.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  A null text
    equals an empty one.  Rows that share an id and a text count one by one and are all
    marked kept; a null id is kept only where no row of the group has an id.
    """
    digests = stored(docs.select(F.col(doc_id), digest(text).alias("__digest")), "exact-copies")
    frequent = stored(frequent_copies(digests, doc_id, counters), "exact-copies")
    common = digests.join(F.broadcast(frequent), "__digest")
    rare = digests.join(F.broadcast(frequent), "__digest", "left_anti")
    sizes = rare.groupBy("__digest").agg(F.count(F.lit(1)).alias("__size"), F.max(doc_id).alias("__keep"))
    return common.unionByName(rare.join(sizes, "__digest")).select(
        F.col(doc_id),
        F.col("__keep").alias("keep_id"),
        F.col("__size").alias("group_size"),
        F.col(doc_id).eqNullSafe(F.col("__keep")).alias("kept"),
        F.col("__digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """The input rows with one row for each distinct text, that with the largest id.

    Of rows that share the id too, any one stays.
    """
    marked = docs.withColumn("__digest", digest(text))
    digests = stored(marked.select("__digest", doc_id), "exact-copies")
    frequent = stored(frequent_copies(digests, doc_id, counters), "exact-copies")
    left = marked.join(F.broadcast(frequent), "__digest", "left").where(F.col("__size").isNull() | F.col(doc_id).eqNullSafe(F.col("__keep")))
    latest = Window.partitionBy("__digest").orderBy(F.col(doc_id).desc_nulls_last())
    return left.withColumn("__copy", F.row_number().over(latest)).where("__copy = 1").select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
