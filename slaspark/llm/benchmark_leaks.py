"""Finds passages of benchmark items in documents, in DataFrame operations alone.

Every run of a few words of an item (a window) is looked for in all documents as a
prefix-filtered set join does it:

1. A window is a set of short word shingles.  A document that holds the window holds all
   of them, so it is enough to look for one: the shingle that the documents hold least often.
2. Where a document has that shingle, its place in the window says where the window would
   begin and end.  Places that reach beyond the document are passed over.
3. The words at that place are compared with the window, one by one.

Only places where all words agree leave the task that reads the document.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaspark.sources.storage import stored

#: Words that a shingle has, unless an item is shorter.
SHINGLE = 3
#: Windows that are broadcast at once, about 200 bytes each; more are looked for in several passes.
MAX_WINDOWS = 500_000
#: Everything in ASCII that is no letter or digit, once A-Z are lower-cased.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The words of a text with A-Z lower-cased; null texts have none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _BREAKS), "")


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Every distinct run of ``window`` words with the ``items`` that hold it; a shorter item is one run."""
    found = items.select(F.col(item_id).alias("item"), words_of(text).alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    runs = found.select("item", "words", size.alias("size"), F.explode(starts).alias("at"))
    return runs.groupBy(F.slice("words", F.col("at"), F.col("size")).alias("window")).agg(F.collect_set("item").alias("items"))


def _shingle(words: str, size: int) -> Column:
    return F.xxhash64(F.slice(words, F.col("at"), F.lit(size)))


def placed_shingles(docs: DataFrame, size: int) -> DataFrame:
    """The ``key`` of the shingle ``at`` every word; place 0, without a key, stands for the document itself."""
    places = docs.select("*", F.explode_outer(F.sequence(F.lit(0), F.size("words"))).alias("at"))
    return places.withColumn("key", F.when(F.col("at") > 0, _shingle("words", size)))


def rarest_shingles(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """The windows whose shingles all occur in ``docs``, each with the ``key`` of the rarest and the words ``before`` it."""
    starts = F.sequence(F.lit(1), F.size("window") - size + 1)
    shingles = windows.select("window", "items", F.explode(starts).alias("at")).withColumn("key", _shingle("window", size))
    sought = F.broadcast(shingles.select("key").distinct())
    counts = placed_shingles(docs.select("words"), size).select("key").join(sought, "key").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min_by(F.struct("key", (F.col("at") - 1).alias("before")), F.struct("n", "at"))
    ranked = shingles.join(counts, "key", "left").groupBy("window", "items").agg(rarest.alias("rarest"), F.count_if(F.col("n").isNull()).alias("absent"))
    return ranked.where("absent = 0").select("window", "items", "rarest.*")


def find_items(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """Where the documents hold ``window`` words in a row of an item, or all words of a shorter one.

    Returns a row for every row of ``docs``, repeated ids included: ``doc_id``, ``n_words``,
    ``places`` (the first and last word of every window found, counted from 1, in order) and
    ``items`` (the distinct ids of the items found, in order).  Null and empty texts have no
    words, and items without words are found nowhere.  An item with a null id has its places
    listed, but not its id.  Other columns are ignored.
    """
    windows = stored(item_windows(items, item_id, item_text, window), "item-windows")
    n, shortest = windows.agg(F.count(F.lit(1)), F.min(F.size("window"))).first()
    size, blocks = min(SHINGLE, shortest or 1), max(1, math.ceil(n / MAX_WINDOWS))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    if blocks > 1:
        source = stored(source, "numbered-documents")
    read = source.select("row", "doc_id", words_of("text").alias("words"))

    def found(part: DataFrame) -> DataFrame:
        sought = stored(rarest_shingles(read, part, size), "rarest-shingles")
        places = placed_shingles(read, size)
        first = F.col("at") - F.col("before")
        last = first + F.size("window") - 1
        fits = (places["key"] == sought["key"]) & (first >= 1) & (last <= F.size("words"))
        same = F.slice("words", F.greatest(first, F.lit(1)), F.size("window")) == F.col("window")
        matched = places.join(F.broadcast(sought), fits & same, "left").where("at = 0 or window is not null")
        place = F.when(F.col("window").isNotNull(), F.struct(first.alias("first"), last.alias("last")))
        return matched.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), place.alias("place"), "items")

    parts = [found(windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == b) if blocks > 1 else windows) for b in range(blocks)]
    whole = reduce(DataFrame.unionByName, parts).groupBy("row", "doc_id", "n_words")
    whole = whole.agg(F.collect_set("place").alias("places"), F.collect_set("items").alias("items"))
    return whole.select(
        F.col("doc_id").alias(doc_id), "n_words", F.sort_array("places").alias("places"), F.sort_array(F.array_distinct(F.flatten("items"))).alias("items")
    )


def covered_words(places: str) -> Column:
    """How many words lie in at least one of the ordered places."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("upto"))
    add = lambda seen, p: F.struct(
        (seen["words"] + F.greatest(p["last"] - F.greatest(seen["upto"], p["first"] - 1), F.lit(0))).cast("long").alias("words"),
        F.greatest(seen["upto"], p["last"]).alias("upto"),
    )
    return F.aggregate(places, start, add, lambda seen: seen["words"])


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that lie in passages of benchmark items, and a digest of those items' ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", covered_words("places").alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.size("places") > 0).alias("contaminated")
    )
