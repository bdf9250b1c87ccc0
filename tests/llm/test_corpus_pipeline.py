"""Stages that drop documents. All texts are made up for the test."""

import random

import corpus_pipeline


def test_short_and_repeated_texts_are_dropped(spark):
    """A fifth of the words may lie in repeated 5-word windows, one more percent may not."""
    def text(*repeated):
        phrases = [" ".join(f"p{i}w{j}" for j in range(size)) for i, size in enumerate(repeated)]
        single = [f"x{i}" for i in range(200 - 2 * sum(repeated) - len(repeated))]
        return " ".join([*phrases, *single, *(f"{phrase} y{i}" for i, phrase in enumerate(phrases))])
    docs = spark.createDataFrame([(1, "only five words in here"), (2, text(5, 5, 5, 6)), (3, text(5, 5, 5, 5)), (4, None)], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_repetitive(spark, docs, "").collect()] == [3]


def test_one_document_of_each_group_stays(spark):
    """Also where ids are null or shared by different texts."""
    a, b, c = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    rows = [(1, a, "x"), (1, b, "x"), (1, b, "x"), (1, b, "y"), (2, a, "x"), (None, a, "x"), (None, c, "x"), (None, c, "x"), (None, c, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(a, 1), (b, 1), (c, None)]


def test_all_stages(spark, tmp_path):
    """Good texts are kept once and packed whole; bad, short, repetitive and copied ones go."""
    rng = random.Random(5)
    good, bad = [f"calm{i}" for i in range(400)], [f"spam{i}" for i in range(400)]
    rows = [(i, " ".join(rng.sample(good if i % 2 else bad, 60)), "en", "s", 1) for i in range(300)]
    rows += [(1001, rows[1][1], "en", "s", 1), (1003, "calm1 calm2", "en", "s", 1), (1005, "calm1 calm2 calm3 " * 40, "en", "s", 1), (1007, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(p.doc_id for p in pieces) == [i for i in range(300) if i % 2]
    assert all(len(p.ids) == 4 * p.length and p.offset + p.length <= 4096 for p in pieces)
