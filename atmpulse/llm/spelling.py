"""Spelling variants: words that differ by one code point from a far more frequent word.

To find words one edit apart without comparing all, every word chooses two
pivots (Deng, Li and Feng, 2014): disjoint bigrams among its rarest ones.
One edit leaves a pivot whole together with all that stands before the first
or behind the second. So each word looks for others that begin as it does up
to the end of its first pivot, or end as it does from its second pivot on,
and that have the pivot among their own rarest bigrams. Of two words one edit
apart, the one whose rarest bigrams end earlier in the order finds the other.

Bigrams are ordered by the number of words that hold them, rarest first. The
letters A-Z and U+00C0 to U+00FF, upper case only where it is accented, make
90 * 90 of them at most.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmpulse.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
RAREST = 3  # one edit breaks two neighbouring bigrams at most, so a third survives
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def count_words(docs: DataFrame, text_column: str, least: int = 5) -> DataFrame:
    """(word, n) of all words of 6 letters or more that occur ``least`` times or more in all texts.

    A word is a whole run of letters, with A-Z lower-cased. Null texts have none.
    """
    find = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}").findall

    def count(batches):
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch["text"]:
                words.update(find((text.as_py() or "").translate(LOWER)))
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])
    return docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)


def rarest_bigrams(word: str, order: dict[str, int]) -> list[int]:
    """Positions of the word's three rarest bigrams, and of any that equal the last of these."""
    ranks = [order[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[:RAREST][-1]
    return [i for i, rank in enumerate(ranks) if rank <= last]


def choose_pivots(word: str, places: list[int], order: dict[str, int]) -> tuple[int, int]:
    """The two disjoint bigrams among ``places`` that are rarest in sum, in order of position.

    Goes along the word once: ``first`` is the rarest bigram that ends before the present one.
    """
    best, first, waiting = None, None, []
    for place in places:
        rank = order[word[place:place + 2]]
        while waiting and waiting[0][1] + 2 <= place:
            ended = waiting.pop(0)
            first = min(first, ended) if first else ended
        if first and (best is None or first[0] + rank < best[0]):
            best = first[0] + rank, first[1], place
        waiting.append((rank, place))
    return best[1], best[2]


def letter_parity(word: str) -> int:
    """A signed 64-bit number with a bit set for every letter that stands an odd number of times; one edit changes two at most."""
    parity = 0
    for letter in word:
        parity ^= 1 << (ord(letter) & 63)
    return parity - (parity >> 63 << 64)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of words that differ by one inserted, deleted or replaced code point, both ways.

    ``words`` has distinct words of 4 letters or more in ``word``.
    """
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))
    holders = words.select(F.explode(F.array_distinct(bigrams)).alias("bigram")).groupBy("bigram").count()
    order = {row["bigram"]: rank for rank, row in enumerate(holders.orderBy("count", "bigram").collect())}  # 8100 rows at most

    @F.arrow_udf("struct<odd_letters:bigint,looks_for:array<string>,found_by:array<string>>")
    def keys(batch: pa.Array) -> pa.Array:
        odd_letters, looks_for, found_by = [], [], []
        for word in batch.to_pylist():
            places = rarest_bigrams(word, order)
            first, second = choose_pivots(word, places, order)
            odd_letters.append(letter_parity(word))
            looks_for.append([word[:first + 2] + "-", "-" + word[second:]])
            found_by.append([key for place in places for key in (word[:place + 2] + "-", "-" + word[place:])])
        kind = pa.list_(pa.string())
        return pa.StructArray.from_arrays([pa.array(odd_letters, pa.int64()), pa.array(looks_for, kind), pa.array(found_by, kind)], ["odd_letters", "looks_for", "found_by"])

    keyed = materialize(words.select("word", keys("word").alias("keys")), "bigram-keys")
    looking = keyed.select("word", F.length("word").alias("size"), F.col("keys.odd_letters").alias("odd"), F.explode("keys.looks_for").alias("key"))
    found = keyed.select(F.col("word").alias("near"), F.length("word").alias("near_size"), F.col("keys.odd_letters").alias("near_odd"),
                         F.explode("keys.found_by").alias("key"))
    pairs = looking.join(found, (looking["key"] == found["key"]) & (F.abs(F.col("size") - F.col("near_size")) <= 1)
                         & (F.bit_count(F.col("odd").bitwiseXOR(F.col("near_odd"))) <= 2)  # spares most of the next test
                         & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    ``form`` is the most frequent word one code point away (of equals the
    first in code-point order), if it occurs at least ``ratio`` times as often;
    else null. ``root`` is where following forms ends, the word itself without
    one. Words are distinct and not null.
    """
    words = materialize(words.select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    # Every step at least multiplies n, so chains are short; each round doubles how far a word has followed its own.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(roots.join(further, "root", "left"), "roots")
        roots = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
