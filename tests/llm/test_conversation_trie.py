"""The tree of shared openings against a plain version, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from slaspark.llm.conversation_trie import digest_ends, opening_tree

SCHEMA = "conv_id {0}, turn int, role string, text string, path string, key string"


def plain(rows):
    """Each opening's counts, from every conversation's list of turns."""
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv] += [] if role is None and text is None else [((turn is not None, turn or 0), (role or "", text or ""))]
    talks = {conv: tuple(said for _, said in sorted(turns, key=lambda t: t[0])) for conv, turns in talks.items()}
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    below = lambda opening: [o for o in members if o[: len(opening)] == opening]
    out = Counter()
    for opening, convs in members.items():
        tree = below(opening)
        parents = {o[:-1] for o in tree if o}
        children = sum(len(o) == len(opening) + 1 for o in tree)
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in tree if o)
        ends = ",".join(str(c) for c in sorted(c for c in convs if talks[c] == opening))
        parent = min(members[opening[:-1]]) if opening else None
        out[min(convs), len(opening), parent, len(convs), children, sum(o not in parents for o in tree), saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: many equal ones, shared openings, a long one, and chats with null turns, roles or texts."""
    rng = random.Random(5)
    out = []
    for conv in range(1, 400):
        said = ["hi", "hi ü"] if conv % 3 == 0 else [rng.choice(["hi", "yes", "no", "ok"]) for _ in range(rng.randint(0, 5))]
        out += [(conv, None, None, None)] + [(conv, i, "user" if i % 2 == 0 else "assistant", text) for i, text in enumerate(said)]
    out += [(1000, i, "user", "hi" if i == 0 else str(i)) for i in range(600)]
    out += [(1001, None, "user", "hi"), (1001, 3, None, "yes"), (1002, 1, "user", None), (1002, 2, "", ""), (1003, 1, "userh", "i"), (None, 1, "user", "hi")]
    rng.shuffle(out)
    return [(*row, "x", "x") for row in out]


COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")


@pytest.mark.parametrize("shards", ["1", "2", "13"])
def test_tree_equals_a_plain_one_in_any_number_of_shards(spark, rows, shards):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        tree = digest_ends(*opening_tree(spark.createDataFrame(rows, SCHEMA.format("long")).repartition(3)))
        assert Counter(tuple(row) for row in tree.select(*COLUMNS).collect()) == plain(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_text_ids_and_an_empty_table(spark, rows):
    named = [(None if r[0] is None else f"c{r[0]}", *r[1:]) for r in rows if (r[0] or 0) < 100]
    tree = digest_ends(*opening_tree(spark.createDataFrame(named, SCHEMA.format("string"))))
    assert Counter(tuple(row) for row in tree.select(*COLUMNS).collect()) == plain(named)
    assert digest_ends(*opening_tree(spark.createDataFrame([], SCHEMA.format("long")))).count() == 0
