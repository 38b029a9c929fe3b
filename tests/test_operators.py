"""Operators checked against brute-force Python on small rows built here.

The rows include nulls, exact ties, repeated rows and one key that holds most
of the rows, so the skew paths (salting, partial limits) are exercised too.
"""

import random
from collections import Counter, defaultdict

import pytest

from slaspark.operators.components import bipartite_components
from slaspark.operators.joins import dimension_join, frequent_keys, null_safe_anti_join
from slaspark.operators.latest import latest_per_key
from slaspark.operators.shares import category_shares_long, category_shares_wide, pair_counts
from slaspark.operators.shuffles import dealt_by, tasks_for, with_packed_texts


def _latest_brute(rows):
    best = {}
    for key, order, payload in rows:
        cand = (order is not None, order if order is not None else 0, payload)
        cur = best.get(key)
        # Newest order first; nulls last; ties go to the smallest payload.
        if cur is None or (cand[0], cand[1]) > (cur[0], cur[1]) or (
            (cand[0], cand[1]) == (cur[0], cur[1]) and payload < cur[2]
        ):
            best[key] = cand
    return {k: (v[1] if v[0] else None, v[2]) for k, v in best.items()}


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{rnd.randint(0, 40)}"
        order = None if rnd.random() < 0.05 else rnd.randint(0, 30)
        rows.append((key, order, f"p{rnd.randint(0, 9)}"))
    rows += [(None, 5, "a"), (None, 9, "b"), ("tie", 3, "z"), ("tie", 3, "y"), ("nulls", None, "q")]
    df = spark.createDataFrame(rows, "k string, o int, p string").repartition(5)
    got = {r["k"]: (r["o"], r["p"]) for r in latest_per_key(df, "k", "o", ties=["p"]).collect()}
    assert got == _latest_brute(rows)
    assert latest_per_key(df, "k", "o").count() == len({r[0] for r in rows})


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in edges:
        a, b = find(("L", left)), find(("R", right))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for left, _ in edges:
        members[find(("L", left))].append(left)
    return {left: min(group) for group in members.values() for left in group}


def test_bipartite_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"r{rnd.randint(0, 60):02d}", f"h{rnd.randint(0, 45):02d}") for _ in range(120)]
    # A chain that needs several propagation rounds, and a repeated edge.
    edges += [(f"c{i}", f"x{i}") for i in range(6)] + [(f"c{i + 1}", f"x{i}") for i in range(5)]
    edges += [("r00", "h00"), ("r00", "h00")]
    df = spark.createDataFrame(edges, "robot string, host string")
    got = {r["robot"]: r["component"] for r in bipartite_components(df, "robot", "host").collect()}
    assert got == _components_brute(edges)


def _join_brute(large, small, how):
    out = []
    for lk, lv in large:
        matches = [sv for sk, sv in small if lk is not None and sk == lk]
        out += [(lk, lv, sv) for sv in matches]
        if how == "left" and not matches:
            out.append((lk, lv, None))
    return Counter(out)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_dimension_join_matches_brute_force(spark, how, max_broadcast_rows):
    rnd = random.Random(1)
    large = [("hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 30)}", i) for i in range(800)]
    large += [(None, -1), (None, -2)]
    small = [("hot", "H1"), ("hot", "H2")] + [(f"k{i}", f"v{i}") for i in range(0, 30, 2)] + [(None, "N")]
    ldf = spark.createDataFrame(large, "key string, lv int")
    sdf = spark.createDataFrame(small, "key string, sv string")
    joined = dimension_join(ldf, sdf, "key", how, max_broadcast_rows=max_broadcast_rows)
    got = Counter((r["key"], r["lv"], r["sv"]) for r in joined.collect())
    assert got == _join_brute(large, small, how)


def test_frequent_keys_finds_every_heavy_key(spark):
    rows = [("a",)] * 400 + [("b",)] * 120 + [(f"x{i}",) for i in range(480)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k string")
    hot = set(frequent_keys(df, "k", 0.1))
    assert hot == {"a", "b"}


def test_null_safe_anti_join(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("c",)], "k string")
    other = spark.createDataFrame([("b",), (None,), ("b",)], "k string")
    assert sorted(r["k"] for r in null_safe_anti_join(df, other, "k").collect()) == ["a", "c"]


def test_category_shares_match_brute_force(spark):
    rows = [("r1", "A")] * 3 + [("r1", "B")] + [("r2", "B")] * 2 + [("r2", None)] + [("r3", "C")]
    df = spark.createDataFrame(rows, "g string, c string")
    counts = pair_counts(df, "g", "c")
    levels = ["A", "B", "C"]
    long = {(r["g"], r["c"]): (r["tickets"], r["matches"], r["share"]) for r in category_shares_long(counts, "g", "c", levels).collect()}
    totals = Counter(g for g, _ in rows)
    for g in totals:
        for lvl in levels:
            m = sum(1 for gg, cc in rows if gg == g and cc == lvl)
            assert long[(g, lvl)] == (totals[g], m, round(m / totals[g], 3))
    wide = {r["g"]: r for r in category_shares_wide(counts, "g", "c", {level: f"u_{level}" for level in levels}).collect()}
    assert wide["r2"]["u_B"] == round(2 / 3, 3) and wide["r2"]["u_A"] == 0.0


def test_latest_per_key_sorts_only_behind_the_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 500 AS k", "id AS o", "'text' AS p")
    behind, before = latest_per_key(df, "k", "o")._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "Sort" in behind and "Sort" not in before


def test_tasks_behind_a_shuffle_grow_with_the_rows(spark):
    df = spark.range(2000).selectExpr("id % 700 AS k", "id AS v")
    dealt = dealt_by(df, "k", 2000, rows_per_task=100)
    assert dealt.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, df.collect()))


def test_tasks_pass_the_number_that_is_written_to_directly_only_for_very_many_rows():
    assert [tasks_for(rows, 10, direct=20) for rows in (1, 199, 200, 201, 800, 801, 4000)] == [1, 20, 20, 20, 20, 21, 100]


def test_latest_per_key_deals_many_rows_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dealt_by, "__defaults__", (50,))
    df = spark.range(1000).selectExpr("id % 500 AS k", "id AS o")
    latest = latest_per_key(df, "k", "o")
    assert latest.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, latest.collect())) == [(k, k + 500) for k in range(500)]


def test_packed_texts_come_back_unchanged(spark):
    # Made-up texts, with the signs that separate packed ones.
    texts = [None, "", "a", "\x01", "\x02", "\x01s", "\x01e\x02", "ñ, \" \x02\x01 "]
    rows = [(i, a, b, c) for i, (a, b, c) in enumerate((a, b, c) for a in texts for b in texts for c in texts)]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    seen = []
    got = with_packed_texts(df, lambda packed: seen.append(packed.columns) or packed.repartition(3, "id"), apart=["b"])
    assert got.columns == df.columns and sorted(map(tuple, got.collect())) == rows
    assert seen == [["id", "b", "__texts"]]
