"""Each stage of the corpus pipeline on made-up documents with odd rows, and on an empty table."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CODE = "def f(x):\n    if x:\n        return  x\n\treturn None\n"


@pytest.fixture(scope="module")
def texts():
    """Prose of made-up words, with insults, copies, a near copy, a passage found twice, code, empty and null texts."""
    rng = random.Random(9)
    prose = lambda n, bad=0.0: " ".join("blork" if rng.random() < bad else f"w{rng.randint(0, 3000)}" for _ in range(n))
    out = {i: prose(60, 0.2 if i % 4 == 0 else 0.0) for i in range(200)}
    passage = prose(60)
    out |= {1001: prose(80), 1003: prose(50), 1005: CODE, 1007: "", 1009: None, 1013: "a\n\nb"}
    out |= {1101: out[1001], 1103: f"{out[1001]} tail", 1105: f"{prose(30)}\n\n{passage}\n\n{prose(30)}", 1107: f"{prose(30)}\n\n{passage}\n  {prose(30)}"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 3 else "en", f"s{i % 4}", None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i % 4 == 0)) for i in range(150)] + [(None, 1), (5000, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def kept(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_toxic_documents_go(spark, docs, folder, texts):
    assert kept(corpus_pipeline.drop_toxic(spark, docs, folder)) == {i: t for i, t in texts.items() if i > 200 or i % 4}


def test_one_of_equal_texts_stays(spark, docs, folder, texts):
    got = kept(corpus_pipeline.drop_copies(spark, docs, folder))
    gone = texts.keys() - got.keys()
    assert len(gone & {1001, 1101}) == 1 and len(gone & {1007, 1009}) <= 1 and gone <= {1001, 1101, 1007, 1009}


def test_one_of_near_copies_stays(spark, docs, folder, texts):
    assert texts.keys() - kept(corpus_pipeline.drop_near_copies(spark, docs, folder)).keys() == {1101, 1103}


def test_only_repeated_passages_are_cut_out(spark, docs, folder, texts):
    docs = docs.where("doc_id not in (1101, 1103)")
    got = corpus_pipeline.drop_passages(spark, docs, folder)
    first, passage, last = texts[1107].partition(texts[1105].split("\n\n")[1])
    want = {i: t for i, t in texts.items() if i not in (1101, 1103)} | {1107: first + last.lstrip()}
    assert kept(got) == want and got.columns == docs.columns
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in got.collect())


def test_packing_takes_every_document(spark, docs, folder, texts):
    pieces = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {p["doc_id"] for p in pieces} == texts.keys()


def test_stages_follow_one_another(spark, folder, texts):
    ids = {p["doc_id"] for p in corpus_pipeline.run(spark, folder).collect()}
    assert {i for i in range(200) if i % 4} | {1003, 1005, 1013, 1105, 1107} <= ids
    assert not ids & {i for i in range(200) if i % 4 == 0} and len(ids & {1001, 1101, 1103}) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, docs, folder, name, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0
