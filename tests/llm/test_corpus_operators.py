"""Corpus operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from slaspark.llm import byte_pairs, exact_copies, language_model, near_copies, packing, passages, text_quality, toxicity, url_rules
from slaspark.llm.blocks import BLOCK, with_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, score string, kept string, n_words string, ids string, component_id string"


def make_texts() -> list[tuple]:
    """Made-up prose with exact and near copies, a shared passage, repeats, empty, null and one very long text."""
    rng = random.Random(7)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = prose(30), prose(120)
    texts = [prose(rng.randint(1, 150)) for _ in range(40)]
    texts += [prose(20) + "\n" + shared + " " + prose(20) for _ in range(4)]
    texts += [base, base, base + " tail", "new " + base, base.upper(), prose(5000), "same line\nsame line\n\nsame line", "a b", "a b", "", None, None, " \t\n", "don't stop now 中文 ＃ # $", "x " * 45]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(3, texts[3]), (5, "another text under a used id"), (None, "no id here"), (-4, texts[2])]
    return [(i, t, None if i is None or i % 5 == 0 else f"s{i % 3}", "en", 1, "x", "x", "x", "x", "x") for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def as_set(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())


@pytest.mark.parametrize("as_text", [False, True])
def test_passages_equal_brute_force(docs, rows, as_text):
    if as_text:
        docs, rows = docs.withColumn("doc_id", F.col("doc_id").cast("string")), [(None if r[0] is None else str(r[0]), *r[1:]) for r in rows]
    seen, want = set(), Counter()
    for doc_id, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or rows[0][0], r[1] is not None, r[1] or "")):
        found = list(re.finditer(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*", text or ""))
        words, gone = [m[1] for m in found], set()
        for i in range(len(words) - 9):
            window = tuple(words[i : i + 10])
            if window in seen:
                gone.update(range(i, i + 10))
            seen.add(window)
        left = text
        for i in sorted(gone, reverse=True):
            # The white space after a text's last word stays.
            left = left[: found[i].start()] + left[found[i].end() if i + 1 < len(found) else found[i].end(1) :]
        want[doc_id, len(words), len(gone), left] += 1
    for block_bytes in (1 << 23, 3000):  # one block, and many
        got = passages.remove_repeated_passages(docs, window=10, block_bytes=block_bytes)
        assert as_set(got, "doc_id", "n_words", "n_removed", "text") == want


def test_blocks_hold_their_bytes_and_one_more_id(spark):
    sizes = [5000] + [10] * 3000 + [20_000] + [700] * 100 + [0] * 50
    for kind in ("long", "string"):
        docs = spark.createDataFrame([(None if i % 500 == 7 else i, "x" * n) for i, n in enumerate(sizes)], "id long, text string")
        dealt, n = with_blocks(docs.withColumn("id", F.col("id").cast(kind)).repartition(5), "id", "text", 8000)
        blocks = dealt.groupBy(BLOCK).agg(F.sum(F.length("text")).alias("bytes"), F.max(F.length("text")).alias("longest"), F.min("id"), F.max("id"), F.count_if(F.isnull("id")))
        blocks = sorted(map(tuple, blocks.collect()))
        assert [b[0] for b in blocks] == list(range(n)) and all(size < 8000 + longest for _, size, longest, *_ in blocks)
        assert all(a[4] < b[3] for a, b in zip(blocks, blocks[1:])) and blocks[0][5] == sum(b[5] for b in blocks) > 0


def test_near_copies_equal_brute_force(docs, rows):
    rows = [r for r in rows if r[0] is not None]
    sets = []
    for r in rows:
        words = WORD.findall((r[1] or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set())
    group = {r[0]: r[0] for r in rows}
    for _ in rows:  # spread the least id until nothing changes
        before = dict(group)
        for a, x in zip(rows, sets):
            for b, y in zip(rows, sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a[0]] = group[b[0]] = min(group[a[0]], group[b[0]])
        if before == group:
            break
    got = near_copies.near_copies(docs.where("doc_id is not null"))
    assert as_set(got, "doc_id", "n_shingles", "component_id", "kept") == Counter((r[0], len(x), group[r[0]], group[r[0]] == r[0]) for r, x in zip(rows, sets))


def test_bands_miss_as_few_pairs_at_any_similarity():
    for percent in (5, 30, 50, 70, 80, 85, 95, 100):
        bands, rows = near_copies.choose_bands(percent / 100)
        assert (1 - (percent / 100) ** rows) ** bands <= 1 / 85_000
    assert near_copies.choose_bands(0.85) == (24, 6)


def test_near_copies_of_low_similarity_are_found(spark):
    rng = random.Random(6)
    rows = []
    for i in range(200):  # pairs that share 60 of 140 words
        shared, own, other = ([f"{kind}{i}x{rng.random()}" for _ in range(n)] for kind, n in (("s", 60), ("a", 40), ("b", 40)))
        rows += [(2 * i, " ".join(shared + own)), (2 * i + 1, " ".join(shared + other))]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1, percent=40)
    assert got.where("kept").count() == 200


def test_a_cluster_cut_into_blocks_gives_the_same_groups(docs, monkeypatch):
    want = as_set(near_copies.near_copies(docs), "doc_id", "component_id")
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", 150)
    assert as_set(near_copies.near_copies(docs), "doc_id", "component_id") == want


def test_exact_copies_equal_brute_force(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((r[0], best[r[1] or ""], len(groups[r[1] or ""]), r[0] == best[r[1] or ""], hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows)
    for counters in (1000, 30):
        assert as_set(exact_copies.exact_copies(docs, counters=counters), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want
    left = exact_copies.drop_exact_copies(docs, counters=30)
    assert left.columns == docs.columns
    assert as_set(left.select("doc_id", F.coalesce("text", F.lit("")).alias("t")), "doc_id", "t") == Counter((best[t], t) for t in groups)


def test_frequent_texts_are_found_by_the_summary(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"t{i}") for i in range(900)]
    digests = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", exact_copies.digest("text").alias("__digest")).repartition(4)
    found = exact_copies.frequent_copies(digests, "doc_id", counters=20).collect()
    assert [(r["__digest"], r["__size"], r["__keep"]) for r in found] == [(hashlib.sha256(b"hot").hexdigest(), 300, 897)]


def test_quality_counts_equal_brute_force(docs, rows):
    want = Counter()
    for r in rows:
        text = r[1] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs, repeated = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if runs[tuple(words[i : i + 3])] > 1:
                repeated.update(range(i, i + 3))
        want[r[0], len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words)] += 1
    got = text_quality.judge_texts(docs)
    assert as_set(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert got.where("base_failed and kept").count() == 0


def test_quality_keeps_prose_and_drops_symbols(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "river", "stone", "light", "a", "walked", "under"]) + rng.choice(["", "", ",", "."]) for _ in range(300))
    rows = [(i, prose(), "en") for i in range(60)] + [(99, " ".join(f"{w}{'#$%&'[i % 4] * 6}" for i, w in enumerate(prose().split())), "en")]
    got = {r["doc_id"]: r["kept"] for r in text_quality.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {i: i != 99 for i in got}


def test_quality_keeps_clean_texts_of_rare_languages(spark):
    """Made-up prose: much English, some Russian with a reference of its own, and one Greek text without."""
    rng = random.Random(2)
    prose = lambda words: " ".join(rng.choice(words.split()) + rng.choice(["", "", ",", "."]) for _ in range(80))
    russian = lambda: prose("река камень свет под мостом шла и на")
    rows = [(i, prose("the of and river stone light a walked under"), "en") for i in range(11_000)]
    rows += [(20_000 + i, russian(), "ru") for i in range(52)] + [(30_000, prose("ποταμός πέτρα φως κάτω και το"), "el"), (30_001, russian(), None)]
    rows += [(40_000, " ".join(f"{w}{'#$%&' * 3}" for w in russian().split()), "ru")]
    got = text_quality.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r["doc_id"] for r in got.where("not kept").collect()] == [40_000]


def test_language_references_do_not_depend_on_partitions(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(60)) for _ in range(64)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    (_, keys, shares), (_, same_keys, same_shares) = (text_quality.language_references(docs.repartition(n))["en"] for n in (1, 64))
    common = Counter(w for t in texts for w in t.split()).most_common(text_quality.COMMON_WORDS)
    assert keys.tolist() == same_keys.tolist() and shares.tolist() == same_shares.tolist()
    assert sorted(shares[:-1]) == pytest.approx(sorted(n / (60 * 64) for _, n in common))


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    assert text_quality.distance(np.array([[2, 2, 0], [0, 0, 5], [0, 0, 0]]), np.array([1.0, 1.0, 0.0])).tolist() == [0, 1, 1]


def test_toxicity_learns_marked_words(spark):
    """Made-up insults among made-up words; scores are judged on examples held out."""
    rng = random.Random(3)
    prose = lambda bad: " ".join(rng.choice(["blork", "snarg", "fleem"]) + rng.choice(["", "s", "ish"]) if bad and rng.random() < 0.08 else f"w{rng.randint(0, 300)}" for _ in range(80))
    rows = [(i, prose(i % 6 == 0), i % 6 == 0) for i in range(600)]
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows] + [(None, 1), (7, None), (10_000, 1)], "doc_id long, toxic int")
    texts = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (-1, "", "x")], "doc_id long, text string, score string")
    got = toxicity.score_toxicity(texts, labels, F.col("doc_id") % 4 != 0)
    scores = {r["doc_id"]: r["score"] for r in got.collect()}
    wrong = [i for i, _, bad in rows if i % 4 == 0 and (scores[i] >= 0.5) != bad]
    assert len(scores) == 602 and len(wrong) <= 2 and scores[-1] < 0.5 and scores[None] < 0.5
    assert all(e["id"] % 4 != 0 for r in got.collect() for e in r["evidence"])


def test_nearest_examples_equal_a_full_comparison(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_ROWS", 8)
    monkeypatch.setattr(toxicity, "MANY", 3)
    rng = np.random.default_rng(5)
    dense = rng.random((300, 12)) * (rng.random((300, 12)) < 0.3)
    dense[:, 11] += 0.1
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    rows, terms = np.nonzero(dense[:250])
    edges = np.searchsorted(rows, np.arange(251))
    index = toxicity.NearestExamples(edges, terms, dense[rows, terms], np.zeros(250, int), list(range(250)), 12)
    for query in dense[250:]:
        found, cosines = index.search(np.flatnonzero(query), query[np.flatnonzero(query)], k=10)
        every = dense[:250] @ query
        assert len(found) >= 10 and np.allclose(cosines[:10], np.sort(every)[::-1][:10])
        assert np.allclose(every[[index.ids[i] for i in found]], cosines)


def test_toxicity_scores_follow_a_plain_comparison_of_all_words(spark):
    """Made-up texts; every word of the examples has its weight, however rare."""
    rng = random.Random(8)
    texts = {i: " ".join(rng.choice(["Blork!", "snarg"]) if i % 4 == 0 and rng.random() < 0.1 else f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(3, 60))) for i in range(160)}
    labels = {i: int(i % 4 == 0) for i in texts if i % 5}
    words = {i: Counter(re.findall(r"[a-z0-9]+", text.lower())) for i, text in texts.items()}
    n, hits = (Counter(w for i in labels if labels[i] >= least for w in words[i]) for least in (0, 1))
    share = sum(labels.values()) / len(labels)

    def weight(word):
        seen, clean, chance = hits[word], n[word] - hits[word], n[word] * share
        ratio = lambda a, b: a * math.log(a / b) if a else 0.0
        evidence = 2 * (ratio(seen, chance) + ratio(clean, n[word] - chance)) if seen > chance else 0.0
        return (math.log((1 + len(labels)) / (1 + n[word])) + 1) * (1 + evidence / toxicity.TELLING)

    def vector(i):
        out = {w: (1 + math.log(k)) * weight(w) for w, k in words[i].items() if n[w]}
        length = math.sqrt(sum(x * x for x in out.values()))
        return {w: x / length for w, x in out.items()}

    vectors = {i: vector(i) for i in texts}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = toxicity.score_toxicity(docs, spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")).collect()
    shares = []
    for row in got:
        cosines = {i: sum(x * vectors[i].get(w, 0) for w, x in vectors[row["doc_id"]].items()) for i in labels}
        assert np.allclose([e["cosine"] for e in row["evidence"]], sorted(cosines.values(), reverse=True)[: len(row["evidence"])])
        least = sorted(cosines.values(), reverse=True)[toxicity.NEAREST - 1]
        near = {i: 1 / (1.05 - c) for i, c in cosines.items() if c >= least - 1e-9}
        vote = (sum(v * labels[i] for i, v in near.items()) + toxicity.PRIOR * share) / (sum(near.values()) + toxicity.PRIOR)
        shares.append((vote, row["score"]))
    # Calibration changes the votes' scale, but not their order.
    votes, scores = np.array(sorted(shares)).T
    assert (np.diff(scores) >= -1e-9).all() and scores[0] < 0.2 and scores[-1] > 0.8
    fit = np.polyfit(toxicity.log_odds(votes), np.log(scores / (1 - scores)), 1)
    assert np.allclose(np.polyval(fit, toxicity.log_odds(votes)), np.log(scores / (1 - scores)), atol=1e-6)


def test_byte_pairs_round_trip_and_safe_cuts(docs, rows, monkeypatch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks)
    encoding = byte_pairs._encoding(ranks)
    for row in encoded.select("text", "ids", "decoded").collect():
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoding.encode_ordinary(row["text"] or "")
    long = "a  b \n c 's d  e  " * 50
    assert [i for part in byte_pairs.safe_parts(long, 20) for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(long)


def test_language_model_equals_a_plain_backoff(docs, rows):
    train = lambda i: i is not None and zlib.crc32(str(i).encode()) % 3 != 0
    tokens = [WORD.findall((r[1] or "").translate({i: i + 32 for i in range(65, 91)})) + [""] for r in rows]
    n = Counter(tuple(ts[i : i + size]) for r, ts in zip(rows, tokens) if train(r[0]) for size in (1, 2, 3) for i in range(len(ts) - size + 1))
    total, distinct = sum(k for run, k in n.items() if len(run) == 1), sum(len(run) == 1 for run in n)

    def probability(context, word):
        if not context:
            return (n[word,] + 0.1) / (total + 0.1 * (distinct + 1))
        seen, share = n[context], language_model.ARC_SHARES[len(context) - 1]
        failure = 1 - share * seen / (seen + share)
        arc = (1 - failure) * n[*context, word] / seen if seen else 0.0
        return arc + failure * probability(context[1:], word)

    score = lambda ts, size: sum(math.log10(probability(tuple(ts[max(0, i - size) : i]), t)) for i, t in enumerate(ts))
    want = Counter((r[0], len(ts), sum(n[t,] > 0 for t in ts), total, round(score(ts, 0), 6), round(score(ts, 2), 6)) for r, ts in zip(rows, tokens))
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 0
    for block_bytes in (1 << 23, 3000):
        got = language_model.score_texts(docs, learn, block_bytes=block_bytes)
        got = got.withColumns({name: F.round(name, 6) for name in ("base_score", "score")})
        assert as_set(got, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score") == want


def test_packing_holds_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path, targets={"s1": 0.5, "s2": 0.2}, window=256).collect()
    own = [p for p in pieces if p["doc_id"] not in (3, 5, None)]
    texts = {r[0]: r[1] for r in rows if r[0] not in (3, 5, None)}
    joined = defaultdict(bytes)
    for p in sorted(own, key=lambda p: (p["doc_id"], p["start"])):
        assert len(joined[p["doc_id"]]) == 4 * p["start"] and p["length"] == len(p["ids"]) // 4
        joined[p["doc_id"]] += p["ids"]
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in joined.items()} == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    windows = defaultdict(list)
    for p in pieces:
        windows[p["sequence_id"]].append(p)
    for held in windows.values():
        held.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in held] == np.cumsum([0, *(p["length"] for p in held)])[:-1].tolist()
    sizes = [sum(p["length"] for p in windows[i]) for i in range(len(windows))]
    assert set(sizes[:-1]) == {256} and sizes[-1] <= 256
    assert abs(sum(p["length"] for p in windows[0] if p["source"] == "s1") - 128) <= 2


def test_packing_gives_every_source_its_share(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, "a b c d e f g h i " * 20, f"s{i % 50}") for i in range(500)] + [(500 + i, "a b c " * 100, "small") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    windows = defaultdict(Counter)
    for p in packing.pack_documents(docs, path, targets={"small": 0.1}, window=500).collect():
        windows[p["sequence_id"]][p["source"]] += p["length"]
    for i in range(10):
        assert abs(windows[i]["small"] - 50) <= 2 and all(abs(windows[i][f"s{j}"] - 9) <= 2 for j in range(50))


def test_packing_carries_small_quanta_to_later_windows():
    totals = np.array([50_000, *[30] * 1000, 7])
    mixture = packing.Mixture(totals, totals / totals.sum(), window=200)
    served = mixture.served(np.arange(402))
    assert (np.diff(served, axis=0) >= 0).all() and served[-1].tolist() == totals.tolist()
    assert served.sum(axis=1).tolist() == [min(200 * k, totals.sum()) for k in range(402)]
    assert np.abs(np.diff(served[:-3, 0]) - 200 * 50_000 / totals.sum()).max() <= 20  # the many small ones take turns
    taken = sorted((window, offset, n) for queue, total in enumerate(totals) for start in range(0, int(total), 1000) for window, offset, n in mixture.place(queue, start, min(1000, int(total) - start)))
    at = 0
    for window, offset, n in taken:  # no gap and no overlap
        assert 200 * window + offset == at and offset + n <= 200
        at += n
    assert at == totals.sum()


def test_url_verdicts(spark):
    cases = [
        ("https://a.example.net/en/x?q", "a.example.net", "/en/x", "example.net/en/", "allow"), ("http://NET/", "net", "/", "net/", "block"),
        ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"), ("http://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
        ("http://notnet/", "notnet", "/", None, "allow"), ("http://x.net", "x.net", "", None, "allow"), ("http://s.org/cart/add#a", "s.org", "/cart/add", None, "block"),
        ("http://s.org/cartoon", "s.org", "/cartoon", None, "allow"), ("no address", "", "", None, "allow"), (None, "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(c[0], "x") for c in cases], "url string, host string")
    assert as_set(url_rules.judge_urls(pages), "url", "host", "path", "rule", "verdict") == Counter(cases)


def test_url_patterns_are_found_by_their_words(spark):
    """Every way to match a pattern, in made-up addresses, against running all patterns on all of them."""
    paths = ["wp-login.php", "wp-admin/", "user/login", "accounts/signup", "users/register?x", "account/Signup", "cart/add", "cart/checkout", "search?q=a", "search/?a=b&s=c", "calendar/2024/5", "feed/", "feed/rss", "feed/atom/"]
    paths += ["?utm_source=a&replytocom=5", "?utm_source=areplytocom=5", "user/loginx", "pixel", "signup", "feeds", "click"]
    hosts = ["a.org", "casino.org", "my-poker.org", "ad.a.org", "ads.a.org", "tracker.site", "TRACK.site", "casinos.org"]
    hosts += [f"www.{word}-a.org" for word in url_rules.HOST_WORDS]
    urls = [f"http://{host}/{path}" for host in hosts for path in paths]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = pages.where(url_rules.pattern_verdict(pages, "url", url_rules.PATTERN_RULES).isNotNull())
    assert {r["url"] for r in found.collect()} == {u for u in urls if any(re.search(rule.pattern, u) for rule in url_rules.PATTERN_RULES)}
    for rule in url_rules.PATTERN_RULES:  # the words that a rule is filed under are in all its matches
        assert all(set(rule.words) <= set(re.split("[^a-z0-9]+", u.lower())) for u in urls if re.search(rule.pattern, u))


def test_the_first_matching_pattern_decides_and_nothing_is_joined(spark, capsys):
    rules = tuple(url_rules.PatternRule(*r) for r in (("allow", "a.*b", ("a", "b")), ("block", "a", ("a",)), ("allow", "c", ("c",)), ("block", "[", ("never",))))
    pages = spark.createDataFrame([("a/b",), ("b/a",), ("c/a/b",), ("c",), ("d",), (None,), ("a/b",)], "url string")
    judged = pages.select("url", url_rules.pattern_verdict(pages, "url", rules).alias("verdict"))
    assert as_set(judged, "url", "verdict") == {("a/b", "allow"): 2, ("b/a", "block"): 1, ("c/a/b", "allow"): 1, ("c", "allow"): 1, ("d", None): 1, (None, None): 1}
    url_rules.judge_urls(pages).explain()
    assert not re.search("Join|Exchange|Python", capsys.readouterr().out)


def test_url_hosts_are_judged_by_their_words(spark):
    """Made-up hosts."""
    blocked = ["best-bets.org", "www.poker.org:80", "online-pharmacy.org", "Pills.shop.org", "adult-chat.org", "a.xxx", "spam-nest.org", "x.ads.org", "casino"]
    allowed = ["alphabet.org", "essex.org", "anti-spam.org", "adult-education.org", "pharmacy.college.edu", "roads.org", "a.org/casino.html", "a.org?from=my-casino.org"]
    pages = spark.createDataFrame([(f"http://{h}",) for h in blocked + allowed], "url string")
    assert {r["url"][7:] for r in url_rules.judge_urls(pages).where("verdict = 'block'").collect()} == set(blocked)


def test_empty_tables(spark, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for df in (
        passages.remove_repeated_passages(nothing), near_copies.near_copies(nothing), exact_copies.exact_copies(nothing), exact_copies.drop_exact_copies(nothing), text_quality.judge_texts(nothing),
        toxicity.score_toxicity(nothing, labels), language_model.score_texts(nothing, F.lit(True)), packing.pack_documents(nothing, path), url_rules.judge_urls(nothing, "text"),
    ):
        assert df.count() == 0
