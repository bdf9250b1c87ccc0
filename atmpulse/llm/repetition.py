"""Repetition rules: how much of a text lies inside repeated word sequences and lines.

Words are hashed to 64 bits; hashes of n words in a row roll on from those of
n - 1. A word counts as repeated at length n when it lies in an n-gram that
stands earlier in the same text. A text is rejected when the characters of
such words, or of repeated lines, take too large a share; longer n-grams are
allowed less (limits after Rae et al., 2021).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from atmpulse.llm.vocabulary import BoundedCache

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
GRAM_LIMITS = {5: 0.15, 7: 0.13, 10: 0.10}  # words in a row: largest share of characters
LINE_LIMIT = 0.20
LEAST_WORDS = 10
REPEAT_PERCENT = 20  # largest share of words in repeated 5-word windows
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "gram_share double, line_share double, kept boolean")

_word_hash = BoundedCache(xxhash.xxh64_intdigest)


def _covered(starts: np.ndarray, size: int, words: int) -> np.ndarray:
    """Marks the words inside the n-grams that begin at ``starts``."""
    edges = np.zeros(words + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + size, 1)
    return np.cumsum(edges[:-1]) > 0


def measure_text(text: str) -> tuple:
    """The values of ``MEASURES`` for one text.

    ``n_repeat_words`` counts words in 5-word windows found twice or more, the
    first included; ``gram_share`` is the largest share over its limit's
    length, as a fraction of that limit.
    """
    words = text.encode("utf-8").split()
    count = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    seen: set[str] = set()
    repeated = [line for line in lines if line in seen or seen.add(line)]
    line_share = sum(map(len, repeated)) / max(1, sum(map(len, lines)))
    repeat_words, gram_share = 0, 0.0
    if count > WINDOW:
        characters = words if text.isascii() else (word.decode("utf-8") for word in words)
        lengths = np.fromiter(map(len, characters), np.int64, count)
        single = np.fromiter(map(_word_hash.__getitem__, words), np.uint64, count)
        rolled = single
        for size in range(2, max(GRAM_LIMITS) + 1):
            if count <= size:
                break
            rolled = rolled[:-1] * MULTIPLIER + single[size - 1:]
            if size != WINDOW and size not in GRAM_LIMITS:
                continue
            order = np.argsort(rolled, kind="stable")
            same = rolled[order[1:]] == rolled[order[:-1]]
            if not same.any():
                break  # no longer n-gram can repeat either
            later = order[1:][same]
            if size == WINDOW:
                repeat_words = int(_covered(np.union1d(later, order[:-1][same]), size, count).sum())
            if size in GRAM_LIMITS:
                share = lengths[_covered(later, size, count)].sum() / lengths.sum()
                gram_share = max(gram_share, float(share / GRAM_LIMITS[size]))
    kept = gram_share <= 1 and line_share <= LINE_LIMIT
    return count, word_chars, symbols, len(repeated), repeat_words, gram_share, line_share, kept


def measure_repetition(text: Column | str) -> Column:
    """Struct column of ``MEASURES`` for a text column.

    Null and empty texts have no words and no repetition; they are kept here.
    """
    @F.arrow_udf(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")
    def measured(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
                          ("n_repeat_words", pa.int64()), ("gram_share", pa.float64()), ("line_share", pa.float64()), ("kept", pa.bool_())])
        columns = list(zip(*(measure_text(t.as_py() or "") for t in texts))) or [()] * kind.num_fields
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))
    return measured(text)


def judge_repetition(text: Column | str) -> Column:
    """``measure_repetition`` with the final verdict in ``kept``, and ``base_failed``.

    Besides the repetition rules, texts under ``LEAST_WORDS`` words fail, and
    those with over ``REPEAT_PERCENT`` of their words in repeated windows.
    """
    measured = measure_repetition(text)
    failed = (measured["n_words"] < LEAST_WORDS) | (100 * measured["n_repeat_words"] > REPEAT_PERCENT * measured["n_words"])
    return measured.withField("kept", ~failed & measured["kept"]).withField("base_failed", failed)
