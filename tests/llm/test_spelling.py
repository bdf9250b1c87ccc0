"""Spelling variants compared with comparing all words; the words are made up for the test."""

import random

from atmpulse.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def plain_variants(counts, ratio=5):
    near = {w: sorted((-n, v) for v, n in counts.items() if one_edit_apart(w, v)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * n else None for w, n in counts.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def made_up_counts(seed):
    rng = random.Random(seed)
    words = {"aaaaaa": 900, "aaaaaaa": 5, "ababab": 40, "bababa": 8, "éàüößç": 60, "éàüöß×": 9, "àààààààà": 5, "Éabcdef": 25, "abcdef": 5}
    letters = "abcé"
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randint(6, 9)))
        words[word] = rng.randint(5, 5000)
        for _ in range(8):
            at, letter = rng.randrange(len(word)), rng.choice(letters)
            edited = rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])
            if len(edited) >= 6:
                words.setdefault(edited, rng.randint(5, 500))
                word = rng.choice([word, edited])
    return words


def test_equals_comparing_all_words(spark):
    for seed in range(3):
        counts = made_up_counts(seed)
        found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
        assert len(found) == len(counts)
        assert {tuple(row) for row in found} == plain_variants(counts)


def test_counts_whole_runs_of_letters(spark):
    texts = [("Garden garden, GARDEN! gardens_garden1", 1), (None, 2), ("", 3), ("ÉCOLES écoles ÷garden÷", 4), ("shorts short", 5), ("x" * 100_000, 6)]
    docs = spark.createDataFrame(texts * 2, "text string, n int")
    found = {tuple(row) for row in spelling.count_words(docs, "text", 2).collect()}
    assert found == {("garden", 8), ("gardens", 2), ("Écoles", 2), ("écoles", 2), ("÷garden÷", 2), ("shorts", 2),
                     ("x" * 100_000, 2)}


def test_words_without_partners_and_empty_tables(spark):
    words = spark.createDataFrame([("garden", 7), ("window", 7)], "word string, n long")
    assert {tuple(row) for row in spelling.spelling_variants(words).collect()} == {
        ("garden", None, "garden", 7, 0, None), ("window", None, "window", 7, 0, None)}
    assert spelling.spelling_variants(words.limit(0)).count() == 0
