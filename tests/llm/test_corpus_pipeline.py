"""The pipeline from documents to tokens over small made-up tables."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row int, root string"


@pytest.fixture
def tables(spark, tmp_path):
    """Writes a documents table, with extra columns named as the stages' own, and a benchmark of one item."""

    def write(texts, item):
        rows = [(i, t, "en", None, len(t or ""), 5, 1, "x") for i, t in texts]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_every_stage_removes_its_documents_and_no_others(spark, tables):
    rng = random.Random(7)
    words = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    clean = [(i, " ".join(rng.choices(words, k=200))) for i in range(30)]
    item = " ".join(rng.choices(words, k=25))
    odd = [
        (30, clean[3][1] + "  "),  # equal apart from white space, and longer: document 3 goes
        (31, clean[4][1].upper()),  # the same fingerprint as document 4
        (32, f"{clean[5][1][:300]} {item} {clean[6][1][:300]}"),
        (33, None),
        (34, "12 34 !"),
        (35, ""),
    ]
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, tables(clean + odd, item)).collect()}
    assert set(got) == set(range(31)) - {3}
    assert all(r["n_tokens"] == len(r["ids"]) > 100 for r in got.values())


def test_one_of_repeated_rows_stays(spark, tables):
    folder = tables([(1, "a b"), (1, "a b"), (1, "a  b"), (1, "other"), (2, "a b"), (3, None), (3, ""), (4, "c"), (5, "c")], None)
    got = corpus_pipeline.distinct_texts(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in got) == [(1, "a  b"), (1, "other"), (3, ""), (4, "c")]


def test_filters_keep_the_columns_of_documents(spark, tables):
    folder = tables([(1, "one short text"), (2, None)], "some item that is long enough")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_empty_table(spark, tables):
    assert corpus_pipeline.run(spark, tables([], "some item that is long enough")).count() == 0
