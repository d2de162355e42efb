"""The corpus pipeline from end to end, with odd tables. All texts and labels are made up for this test."""

import random

import pytest

import corpus_pipeline
from encore.llm import line_dedup

WORDS = [f"word{i}" for i in range(400)]


def article(seed, sentences=30):
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choices(WORDS, k=9)).capitalize() + "." for _ in range(sentences))


def edited(text, places):
    words = text.split(" ")
    for at in places:
        words[at] = "edited"
    return " ".join(words)


TEXTS = [article(1), article(2), edited(article(1), (40, 41, 150)), article(3), article(1), article(2) + " " + article(4), None, "", "short"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lowered_text string, removed_lines int, row string"


@pytest.fixture
def corpus(spark, tmp_path):
    def write(texts, labels=()):
        rows = [(i, t, None if i % 3 else "en", None if i == 6 else "s", len(t or ""), "x", 7, None) for i, t in enumerate(texts)]
        folder = f"{tmp_path}/{len(texts)}-{len(labels)}"
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return write


def test_stages_keep_the_right_documents(spark, corpus):
    folder = corpus(TEXTS)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, name
        docs = spark.createDataFrame(left.collect(), left.schema)
        sizes.append(docs.count())
    # Copy 4 and revision 2 of text 0 are gone, and so is the part of text 5 that text 1 has.
    assert sizes[:2] == [9, 9]
    got = {r["doc_id"]: r["text"] for r in docs.collect() if r["text"]}
    assert got == {0: TEXTS[0], 1: TEXTS[1], 3: TEXTS[3], 5: article(4), 8: "short"}
    assert {r["removed_lines"] for r in docs.collect()} == {7}


def test_whole_runs(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus(TEXTS))
    left = {r["doc_id"] for r in packed.collect()}
    # Of the texts that are or became empty at most one is left.
    assert {0, 1, 3, 5} <= left and len(left & {2, 4, 6, 7}) <= 1
    assert corpus_pipeline.run(spark, corpus([])).count() == 0


def test_small_differences_are_no_documents(spark):
    rows = spark.createDataFrame([(1, TEXTS[0], 5), (2, TEXTS[2], 5), (3, article(9, 6), 5)], "doc_id long, text string, n_chars int")
    assert [r["text"] for r in line_dedup.drop_repeated_passages(rows).orderBy("doc_id").collect()] == [TEXTS[0], "", article(9, 6)]
    assert line_dedup.remove_repeated_passages(rows).where("doc_id = 2").first()["text"] != ""
