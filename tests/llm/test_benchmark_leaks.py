"""The search for benchmark passages against a brute-force version, on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from slaspark.llm import benchmark_leaks
from slaspark.llm.benchmark_leaks import covered_words, find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def brute_force(docs, items, window):
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(window, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(item)
    out = Counter()
    for doc, text in docs:
        found, places, held = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if (run := tuple(found[i : i + size])) in windows:
                    places.add((i + 1, i + size))
                    held |= windows[run]
        covered = {w for first, last in places for w in range(first, last + 1)}
        out[doc, len(found), tuple(sorted(places)), len(covered), tuple(sorted(held - {None}))] += 1
    return out


@pytest.fixture(scope="module")
def tables():
    """Made-up prose that repeats few words, with passages of items, some in other case and marks."""
    rng = random.Random(3)
    vocabulary = ["a", "the", "Ünd", "é1", "b", "C", "dd", "中文"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, prose(rng.randint(4, 20))) for i in range(12)] + [(50, None), (51, " ... "), (None, prose(8)), (3, prose(9))]
    items += [(60, items[0][1]), (61, items[1][1].upper().replace(" ", "--"))]
    docs = [(i, prose(rng.randint(0, 60))) for i in range(40)]
    docs += [(100 + i, f"{prose(5)}, {text}! {prose(5)}") for i, (_, text) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "?!\n"), (None, items[2][1]), (7, items[4][1]), (7, items[4][1]), (300, prose(3000)), (301, "a " * 500)]
    return docs, items


@pytest.mark.parametrize("window, short, at_once", [(5, (), 10**6), (5, ((70, "é1"), (71, "dd b")), 10**6), (4, (), 20)])
def test_places_equal_brute_force(spark, tables, monkeypatch, window, short, at_once):
    monkeypatch.setattr(benchmark_leaks, "MAX_WINDOWS", at_once)
    docs, items = tables[0], tables[1] + list(short)
    # Columns that the search makes itself may stand in its input.
    left = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, words string, row int").repartition(3)
    right = spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, window string")
    found = find_items(left, right, window=window).select("*", covered_words("places").alias("covered"))
    got = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.places)), r.covered, tuple(r["items"])) for r in found.collect())
    assert got == brute_force(docs, items, window)


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(tables, ("doc_id", "item_id")))
    assert find_items(docs.limit(0), items).count() == 0
    without = find_items(docs, items.limit(0))
    assert without.count() == len(tables[0])
    assert without.where("size(places) > 0 or size(items) > 0").count() == 0


def test_main_path_needs_no_python_workers(spark, tables, capsys):
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(tables, ("doc_id", "item_id")))
    find_items(docs, items).explain()
    assert not re.search("Python|InArrow|InPandas", capsys.readouterr().out)
