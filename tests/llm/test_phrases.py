"""Phrases compared with a plain count over all texts."""

import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from atmpulse.llm import phrases

TRANSLATION = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(rows, support, percent=80, best=2000):
    counts, totals = Counter(), Counter()
    for text, language in rows:
        language = language or "und"
        totals[language] += 0
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(TRANSLATION)):
            words = re.findall("[^ \t]+", piece)
            totals[language] += len(words)
            counts.update((language, tuple(words[i:i + size])) for size in range(1, 5) for i in range(len(words) - size + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= support}
    found = {}
    for (language, words), a in frequent.items():
        around = [b for (other, longer), b in frequent.items() if other == language and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= percent * a for b in around):
            continue
        cuts = [(counts[language, words[:k]], counts[language, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(cuts))
        found.setdefault(language, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(language, rank, phrase.decode(), -a, left, right, totals[language], -score) for language, listed in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(listed)[:best], 1)}


ODD_ROWS = [("Old Town hall. old town Hall, OLD town", "en"), (None, "en"), ("", None), ("old town\told  town\nhall", None),
            ("École à côté; École à côté! École à", "fr"), ("a a a a a a a", "en"), ("\x1c b \x1c b \x1c b", "en"), ("...,,,", "xx"),
            ("new york city new york city new york", "en"), ("word " * 3000, "de"), ("one two. " * 40, None)]


@pytest.mark.parametrize("support,partitions,shards", [(3, 1, 10), (3, 2, 2), (2, 6, 10), (9, 3, 2), (20, 12, 3)])
def test_equals_plain_counts(spark, monkeypatch, support, partitions, shards):
    monkeypatch.setattr(phrases, "SHARDS", shards)
    docs = spark.createDataFrame(ODD_ROWS * 2, "text string, lang string").repartition(partitions)
    found = phrases.collocations(docs, "text", "lang", support)
    assert {tuple(row) for row in found.collect()} == plain_collocations(ODD_ROWS * 2, support)
    assert found.count() == len(plain_collocations(ODD_ROWS * 2, support))


def test_breaks_cut_long_texts_into_blocks(monkeypatch):
    texts = pa.array(["red fox. red fox ran, " * 50] * 3, pa.string()).cast(pa.binary())
    whole = [words for words, _ in phrases._blocks(texts)]
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 100)
    blocks = [words for words, _ in phrases._blocks(texts)]
    breaks = phrases.BREAK
    assert len(whole) == 1 and len(blocks) > 10
    assert [w for w in sum(blocks, []) if w != breaks] == [w for w in whole[0] if w != breaks]
    assert all(words[-1] in (breaks, b"ran") or words[-1] == b"fox" for words in blocks)


def test_ties_limits_and_empty_tables(spark):
    docs = spark.createDataFrame([("a b. c d. e f. a b. c d. e f", "en", 1)], "text string, lang string, phrase int")
    found = phrases.collocations(docs, "text", "lang", 2, best=2).orderBy("rank").collect()
    assert [(row["rank"], row["phrase"]) for row in found] == [(1, "a b"), (2, "c d")]
    assert phrases.collocations(docs.limit(0), "text", "lang", 2).count() == 0


def test_words_are_not_kept_once_counted():
    texts = pa.array([" ".join(f"word{i}" for i in range(start, start + 1000)) for start in range(0, 100_000, 1000)], pa.string()).cast(pa.binary())
    tracemalloc.start()
    try:
        assert sum(len(words) for words, _ in phrases._blocks(texts)) == 100_000 + 99  # with the breaks between texts
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()
