"""Phrases whose words stand together more often than their parts do alone.

Frequent phrases are mined in shards (Savasere, Omiecinski and Navathe, 1995).
The partitions of the texts are dealt to ``SHARDS`` shards. A phrase that
reaches the support in all texts reaches that share of it in at least one
shard, so each shard lists its words and pairs from this lowered support on.
The union of the lists, less what cannot reach the support by the listed
counts, gives the candidates; a longer phrase is one if all its pairs are. A
second pass counts the candidates in all texts, by their words and exactly.

Shards are counted by Spark's grouping, so one may be larger than any task.
Phrases are told apart by 64-bit hashes inside a block of texts and in the
lists, and by their words everywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmpulse.llm.hash_filter import HashFilter, broadcast_filter
from atmpulse.session import materialize

LONGEST_PHRASE = 4
BLOCK_BYTES = 2 << 20
SHARDS = 10
BREAK = b"\xff"  # never part of UTF-8 text
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A-Z in lower case; signs and line ends that no phrase crosses.
NORMAL_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * BREAK)
NO_LANGUAGE = "und"

_hash = xxhash.xxh64_intdigest


def _blocks(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and breaks of the texts with their hashes, in blocks of bounded size; long texts are cut at breaks."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            yield from _cut(held)
            held, size = [], 0
    yield from _cut(held)


def _cut(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    data = BREAK.join(texts).translate(NORMAL_BYTES)
    at = 0
    while at < len(data):
        end = data.find(BREAK, at + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        words = data[at:end].replace(BREAK, b" " + BREAK + b" ").split()
        yield words, np.fromiter(map(_hash, words), np.uint64, len(words))
        at = end


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.uint64, pa.Array]]:
    """Each language of a batch, its hash and its texts."""
    languages = batch["language"].dictionary_encode()
    for number, language in enumerate(languages.dictionary.to_pylist()):
        yield language, np.uint64(_hash(language)), batch["text"].filter(pc.equal(languages.indices, number))


def _grams(hashes: np.ndarray, language: np.uint64, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: the hash of the phrase at each position, and whether one stands there."""
    whole = hashes != np.uint64(_hash(BREAK))
    rolled, inside = hashes + language, whole
    for size in range(1, longest + 1):
        if size > 1:
            rolled, inside = rolled[:-1] * MULTIPLIER + hashes[size - 1:], inside[:-1] & whole[size - 1:]
        yield rolled, inside


def _list_phrases(batches):
    """(phrase, occurrences) of all words and pairs in each block of texts."""
    for batch in batches:
        for _, language, texts in _by_language(batch):
            for _, hashes in _blocks(texts):
                phrases, counts = np.unique(np.concatenate([rolled[inside] for rolled, inside in _grams(hashes, language, 2)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(counts)], ["phrase", "occurrences"])


def _candidates(hashes: np.ndarray, language: np.uint64, listed: HashFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``LONGEST_PHRASE`` words: the hashes of a block's candidate phrases and where they begin."""
    pairs = inside = None
    for size, (rolled, whole) in enumerate(_grams(hashes, language, LONGEST_PHRASE), 1):
        if size <= 2:
            inside = pairs = whole & listed.may_hold(rolled)
        else:
            inside = inside[:-1] & pairs[size - 2:]
        places = np.flatnonzero(inside)
        yield rolled[places], places


def _count_candidates(listed: Broadcast):
    """Counts each block's candidate phrases, and all its words under the empty phrase."""
    def count(batches):
        for batch in batches:
            for name, language, texts in _by_language(batch):
                for words, hashes in _blocks(texts):
                    phrases, counts = [b""], [[len(words) - words.count(BREAK)]]
                    for size, (rolled, places) in enumerate(_candidates(hashes, language, listed.value), 1):
                        _, first, found = np.unique(rolled, return_index=True, return_counts=True)
                        phrases += [b" ".join(words[i:i + size]) for i in places[first].tolist()]
                        counts.append(found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array(np.concatenate(counts), pa.int64())], ["language", "phrase", "occurrences"])
    return count


def frequent_phrases(docs: DataFrame, text_column: str, language_column: str, support: int) -> DataFrame:
    """(language, phrase, occurrences) of all phrases of 1 to 4 words that occur ``support`` times or more.

    A row with an empty phrase counts all words of its language. Null texts
    are empty, a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE)).alias("language"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    local_support = -(-support // SHARDS)
    in_shards = texts.mapInArrow(_list_phrases, "phrase long, occurrences long").groupBy(
        "phrase", (F.spark_partition_id() % SHARDS).alias("shard")).agg(F.sum("occurrences").alias("occurrences"))
    # A shard that does not list a phrase still holds up to one occurrence less than the local support.
    listed = in_shards.where(F.col("occurrences") >= local_support).groupBy("phrase").agg(
        (F.sum("occurrences") + (local_support - 1) * (SHARDS - F.count("*"))).alias("most")).where(F.col("most") >= support)
    candidates = broadcast_filter(listed, "phrase")
    return texts.mapInArrow(_count_candidates(candidates), "language string, phrase string, occurrences long").groupBy(
        "language", "phrase").agg(F.sum("occurrences").alias("occurrences")).where((F.col("occurrences") >= support) | (F.col("phrase") == ""))


def _part(first: Column | int, size: Column | int) -> Column:
    """``size`` words of the phrase from word ``first`` (from 1) on."""
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, text_column: str, language_column: str, support: int = 30, scale: int = 2_000_000,
                 contained_percent: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: (language, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``n`` all words. Cut in two, its parts occur ``l``
    and ``r`` times, and ``scale * a / (l + r)`` rounded down is the cut's
    score; the lowest cut counts, of equals the one after the fewest words. A
    phrase is left out if a longer one around it reaches ``contained_percent``
    of its occurrences. Equal scores go by ``a``, then by phrase.
    """
    counted = materialize(frequent_phrases(docs, text_column, language_column, support), "phrases")
    totals = counted.where("phrase = ''").select("language", F.col("occurrences").alias("n"))
    parts = counted.where("phrase <> ''").select("language", "phrase", "occurrences")
    phrases = parts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1).withColumnRenamed("occurrences", "a")

    cuts = phrases.select("language", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), _part(1, k).alias("left"), _part(k + 1, F.size("words") - k).alias("right")))).alias("cut"))
    left = parts.select("language", F.col("phrase").alias("left"), F.col("occurrences").alias("l"))
    right = parts.select("language", F.col("phrase").alias("right"), F.col("occurrences").alias("r"))
    scored = cuts.select("language", "phrase", "a", "cut.*").join(left, ["language", "left"]).join(right, ["language", "right"]).withColumn(
        "score", F.expr(f"(CAST(a AS decimal(20,0)) * {scale}) div (l + r)")).groupBy("language", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("lowest"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda first: _part(first, size))))
    around = phrases.where(F.size("words") > 2).select("language", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy(
        "language", "phrase").agg(F.max("longer").alias("longer"))
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.join(around, ["language", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * F.lit(100).cast("decimal(3,0)") < F.col("a") * F.lit(contained_percent).cast("decimal(3,0)"))
    ).select("language", "phrase", "a", "lowest.l", "lowest.r", "lowest.score").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= best).join(totals, "language").select(
        "language", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
