"""Measures of repetition against plain counting."""

import random
import re

from atmpulse.llm.repetition import GRAM_LIMITS, LINE_LIMIT, measure_repetition, measure_text


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    later_lines = [line for i, line in enumerate(lines) if line in lines[:i]]

    def covered(size, later_only):
        grams = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        starts = [i for i, g in enumerate(grams) if (g in grams[:i] if later_only else grams.count(g) > 1)]
        return {i + j for i in starts for j in range(size)}
    total = sum(map(len, words))
    share = max(sum(len(words[i]) for i in covered(n, True)) / max(1, total) / limit for n, limit in GRAM_LIMITS.items())
    line_share = sum(map(len, later_lines)) / max(1, sum(map(len, lines)))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(later_lines), len(covered(5, False)),
            round(share, 9), round(line_share, 9), share <= 1 and line_share <= LINE_LIMIT)


def test_against_plain_counting():
    rng = random.Random(6)
    texts = ["", " \n\t", "a b c d e", "a b c d e f", "é$ é$ é$ é$ é$ é$ é$", "x\n \nx\nx \ny\x0b\nx", "a\x85b c\xa0d " * 4, "a b c d e a b c d e"]
    for _ in range(60):
        words = [rng.choice("abc") * rng.randint(1, 2) for _ in range(rng.randint(1, 12))]
        texts.append("".join(rng.choice(words) + rng.choice("   \n") for _ in range(rng.randint(1, 90))))
    for text in texts:
        got = measure_text(text)
        assert (*got[:5], *(round(x, 9) for x in got[5:7]), got[7]) == plain(text), text


def test_column(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "spam spam " * 500, 5)], "doc_id long, text string, n_words int")
    out = [(r.m.n_words, r.m.kept) for r in docs.withColumn("m", measure_repetition("text")).orderBy("doc_id").collect()]
    assert out == [(0, True), (0, True), (1000, False)]
    assert docs.limit(0).withColumn("m", measure_repetition("text")).count() == 0
