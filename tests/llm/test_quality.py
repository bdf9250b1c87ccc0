"""The classifier learns from labelled texts and scores odd ones. All texts are made up for the test."""

import random

from atmpulse.llm.quality import labelled_sample, quality_score, scorer, train_quality_model


def texts(rng, count, label):
    words = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    for _ in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(5, 200))]
        if not label:
            kind = rng.randrange(3)
            text = [w + "$$$" for w in text] if kind == 0 else [w.upper() + "!!" for w in text] if kind == 1 else [w for w in text for _ in range(8)]
        yield " ".join(text)


def test_held_out_accuracy():
    rng = random.Random(4)
    rows = [(t, label) for label in (0, 1) for t in texts(rng, 300, label)]
    rng.shuffle(rows)
    score = scorer(train_quality_model(*map(list, zip(*rows[:400]))))
    assert sum((score(t) >= 0.5) == label for t, label in rows[400:]) >= 190


def test_word_order():
    """Texts of the same words differ by their phrases alone."""
    rng = random.Random(5)
    phrases = [(f"first{i}", f"second{i}") for i in range(20)]
    rows = [(" ".join(w for p in rng.choices(phrases, k=40) for w in (p if label else p[::-1])), label) for _ in range(200) for label in (0, 1)]
    score = scorer(train_quality_model(*map(list, zip(*rows[:300]))))
    assert sum((score(t) >= 0.5) == label for t, label in rows[300:]) >= 95


def test_sample_and_odd_texts(spark):
    """Repeated ids count once, null labels and ids are left out, and null texts score as empty ones."""
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (3, "c"), (None, "d"), (4, "e")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (9, 1)], "doc_id long, quality int")
    sample = labelled_sample(docs, labels, "doc_id", "text", "quality", 100)
    assert sample == (["a b", ""], [0, 1])
    for model in (train_quality_model(*sample), train_quality_model([], [])):
        scores = [r.s for r in docs.select(quality_score("text", model).alias("s")).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[2] == scorer(model)("")
    assert scores[0] == 0.5
    assert docs.limit(0).select(quality_score("text", model)).count() == 0
