"""Token alignment against a plain byte-by-byte version, on small tables with odd texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from slaspark.llm import token_alignment
from slaspark.llm.token_alignment import align_tokens, byte_alphabet, rate_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in several scripts, with marks of special tokens, double spaces, nulls and repeats."""
    rng = random.Random(11)
    words = "the unbelievable Größe niño 中文 tokenization <|endoftext|> </s> 12345 don't 🙂 x é".split()
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    out = [prose(rng.randint(1, 40)) for _ in range(30)] + [prose(3000), "a" * 3000]
    out += ["", None, " ", "two  spaces", "line\nbreak", "tab\there", "a▁b", " begins with a space", "ends with one ", "same text", "same text", "\x00", "ﬁ"]
    return out


def tokens(pair, text):
    """Each tokenizer's ids and their bytes, one by one."""
    alphabet = byte_alphabet()
    a = [(i, bytes(alphabet[c] for c in pair.a.id_to_token(i))) for i in pair.a.encode(" " + text, add_special_tokens=False).ids]
    piece = lambda i: bytes([int(pair.b.id_to_piece(i)[3:5], 16)]) if pair.b.is_byte(i) else pair.b.id_to_piece(i).replace("▁", " ").encode()
    b = [(i, piece(i)) for i in pair.b.encode(text)]
    whole = (" " + text).encode()
    return (a, b) if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole else ([], [])


def plain(texts):
    pair, found, documents = token_alignment.TokenizerPair(*FILES), [], Counter()
    for text in texts:
        a, b = tokens(pair, text or "")
        owner = [[(k, i) for k, (i, data) in enumerate(side) for _ in data] for side in (a, b)]
        links = list(dict.fromkeys(zip(*owner)))
        cuts = [set(accumulate(len(data) for _, data in side)) for side in (a, b)]
        groups, at = [], 0
        for cut in sorted(cuts[0] & cuts[1]):
            groups.append("|".join(",".join(str(i) for _, i in dict.fromkeys(side[at:cut])) for side in owner))
            at = cut
        found.append((len(a), len(b), len(groups), ";".join(groups), [(x[1], y[1]) for x, y in links]))
        documents.update(set(found[-1][-1]))
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    rated = lambda links: (len(links), sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links))
    return [(*f[:4], *rated(f[4])) for f in found]


def test_groups_and_links_equal_a_plain_alignment(spark, texts):
    want = plain(texts)
    assert sum(w[0] == 0 for w in want) < len(want) / 3
    rows = [(None if i == 3 else i // 2, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    got = rate_links(align_tokens(docs, *FILES)).select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum")
    assert Counter(map(tuple, got.collect())) == Counter((r[0], *w) for r, w in zip(rows, want))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert rate_links(align_tokens(docs, *FILES)).count() == 0
