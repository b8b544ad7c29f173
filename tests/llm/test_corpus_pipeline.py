"""Stages of the corpus pipeline on small tables made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


LETTERS = random.Random(0)
VOCABULARY = ["".join(LETTERS.choices("abcdefghijk", k=LETTERS.randint(3, 8))) for _ in range(100)]


def prose(seed, n=80):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def documents(spark, rows):
    rows = [(i, text, "en", source, len(text or "")) for i, text, source in rows]
    clashing = {c: F.lit(7) for c in ("ranges", "_at", "kept", "score", "class_id", "size")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(clashing)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Insults mark the toxic texts; one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    shared = prose(50)
    rows = [(i, f"you idiot {prose(i)}" if i < 10 else prose(i), "ab"[i % 2]) for i in range(40)]
    rows += [(41, prose(20), "a"), (42, f"{prose(42)} {shared}", "a"), (43, f"{shared} {prose(43)}", "b")]
    rows += [(44, f"{prose(44)} {prose(60, 40)}", "a"), (45, None, "a"), (46, "", None)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 10)) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(60, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should_and_no_more(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda frame: {r.doc_id for r in frame.select("doc_id").collect()}
    every = ids(docs)
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == every - set(range(10))
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == every - {41, 46}
    cut = corpus_pipeline.cut_repeats(spark, docs, folder)
    texts = {r.doc_id: r.text for r in cut.where("doc_id in (42, 43, 44)").collect()}
    assert ids(cut) == every and cut.columns == docs.columns
    assert (texts[42].strip(), texts[43].strip()) == (prose(42), prose(43)) and texts[44].endswith(prose(60, 40))
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == every - {44}
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == [c for c in docs.columns if c != "size"] + ["size", "source_size", "target", "taken"]


def test_the_whole_run(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert found and set(found) <= {*range(10, 40), 42, 43}
    assert all(0 < r.taken <= 3 * r.size for r in found.values())


def test_an_empty_table_stays_empty(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_a_repeated_row_stays_once_and_keeps_its_text(spark):
    text = " ".join(f"word{i}" for i in range(80))
    other = " ".join(f"other{i}" for i in range(80))
    rows = [(1, text, len(text)), (1, text, len(text)), (2, other, len(other)), (3, other, len(other)), (3, other, len(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        docs = stage(spark, docs, "")
    assert sorted(map(tuple, docs.collect())) == [rows[0], rows[2]]


def test_texts_under_one_id_are_different_documents(spark):
    docs = documents(spark, [(3, prose(1), "a"), (5, prose(1), "a"), (5, prose(2), "a"), (5, prose(3), "a")])
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted([(3, prose(1)), (5, prose(2)), (5, prose(3))])
