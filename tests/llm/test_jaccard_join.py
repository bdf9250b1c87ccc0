"""Groups of similar n-gram sets compared with comparing all pairs; the texts are made up for the test."""

import random

import numpy as np
import pytest

from atmpulse.llm import jaccard_join


def plain_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, size, percent):
    sets = [plain_set(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    least = {}
    for (row_id, _), g in zip(rows, group):
        least[g] = min(least.get(g, row_id), row_id)
    return {(row_id, len(s), least[g]) for (row_id, _), s, g in zip(rows, sets, group)}


def edited_texts(seed, count):
    """Texts with chains of small edits, so that many pairs lie close to the limit on either side."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        if not texts or rng.random() < 0.15:
            texts.append([rng.choice("abcdefghijkl") * rng.randint(1, 3) for _ in range(rng.choice([1, 2, 3, 9, 12, 25, 60, 150, 400]))])
            continue
        words = list(rng.choice(texts[-12:]))
        for _ in range(rng.randint(0, 1 + len(words) // 40)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 2)] = [rng.choice("xyzuvw") for _ in range(rng.randint(0, 2))]
        texts.append(words or ["a"])
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("seed,size,percent", [(1, 3, 90), (2, 3, 90), (3, 2, 80)])
def test_equals_comparing_all_pairs(spark, seed, size, percent):
    rows = list(enumerate(edited_texts(seed, 250))) + [(900, None), (901, ""), (902, " \n\t"), (903, "A b"), (904, "a  B"), (905, "a b c"), (906, "é É")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.jaccard_groups(docs, "doc_id", "text", size, percent).collect()
    assert len(found) == len(rows)
    assert {tuple(row) for row in found} == plain_groups(rows, size, percent)


def test_large_pools_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHARE_GRAMS", 2000)
    rows = list(enumerate(edited_texts(5, 150)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(row) for row in jaccard_join.jaccard_groups(docs, "doc_id", "text").collect()} == plain_groups(rows, 3, 90)


def test_tree_finds_what_plain_sets_find():
    rng = np.random.default_rng(1)
    base = np.arange(60)
    sets = [np.unique(np.concatenate((rng.choice(base, rng.integers(30, 60), replace=False), rng.integers(60, 70, 2)))) for _ in range(80)]
    sets += [np.array([3]), np.array([3, 4]), np.arange(30)]
    tree = jaccard_join.PrefixTree(sets)
    for wanted in sets:
        present = np.zeros(70, bool)
        present[wanted] = True
        for percent in (60, 90):
            expected = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, wanted)) >= percent * len(np.union1d(s, wanted))]
            assert sorted(tree.similar(wanted, present, percent)) == expected


def test_repeated_rows_null_ids_long_texts_and_empty_tables(spark):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    rows = [(None, "one two three four", 1), (5, "one two three four", 2), (5, "one two three four", 2), (7, long_text, 3), (6, long_text + " end", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    found = jaccard_join.jaccard_groups(docs, "doc_id", "text").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(None, 2, 5), (5, 2, 5), (5, 2, 5), (7, 59_998, 6), (6, 59_999, 6)]))
    assert jaccard_join.jaccard_groups(docs.limit(0), "doc_id", "text").count() == 0
