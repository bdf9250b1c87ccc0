"""Quality classifier: word and character n-gram vectors averaged per text.

Every word stands for several features: itself and its character n-grams, each
hashed to a row of an embedding table; its vector is their mean. Two words in
a row are hashed to a row too; all pairs of a word with itself share one, so
that repetition counts with words never seen in training. A text's vector is
the mean over all words and pairs, and a softmax layer turns it into class
probabilities (after Joulin et al., 2016). Table and layer are learned
together by stochastic gradient descent in numpy, from a bounded sample of
labelled rows.

With two classes the softmax depends only on one number per feature, its
vector times the difference of the class weights. Scoring needs just those
numbers, so a text's score is a mean over cached word values and looked-up
pair values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmpulse.llm.vocabulary import BoundedCache

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS  # for words with their n-grams, and as many again for pairs
REPEAT = 2 * BUCKETS  # the pair of any word with itself
GRAM_SIZE = 3
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_features(word: bytes) -> list[int]:
    """Rows of the embedding table for a word: itself and its n-grams of bytes, ends marked."""
    marked = b"<" + word + b">"
    return [crc32(word) % BUCKETS, *(crc32(marked[i:i + GRAM_SIZE], 1) % BUCKETS for i in range(len(marked) - GRAM_SIZE + 1))]


def pair_features(words: list[bytes]) -> np.ndarray:
    """The row of the embedding table for every two words in a row."""
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    first, second = hashes[:-1], hashes[1:]
    mixed = ((first << np.uint64(32) | second) * MULTIPLIER) >> np.uint64(64 - BUCKET_BITS)
    return np.where(first == second, REPEAT, BUCKETS + mixed.astype(np.int64))


@dataclass(frozen=True)
class QualityModel:
    """One 32-bit float per feature, and the value of a text without words."""

    values: bytes
    bias: float


def _weighted_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's features with their weights, which add up to 1 (or to 0 without words)."""
    words = text.encode("utf-8").split()
    found = pair_features(words).tolist()
    weights = [1.0] * len(found)
    total = max(1, len(words) + len(found))
    for word in words:
        features = word_features(word)
        found += features
        weights += [1 / len(features)] * len(features)
    index, place = np.unique(np.array(found, np.int64), return_inverse=True)
    return index, (np.bincount(place, weights) / total).astype(np.float32)


def train_quality_model(texts: list[str], labels: list[int], dimensions: int = 8, epochs: int = 5, rate: float = 0.5,
                        seed: int = 1) -> QualityModel:
    """Learns to tell label 1 from label 0. Without rows every text scores one half."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (REPEAT + 1, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    rows = list(map(_weighted_features, texts))
    steps, step = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            index, weights = rows[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = weights @ vectors[index]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            # The root of the weights, so that a long text still moves the vectors of its words.
            vectors[index] -= np.sqrt(weights)[:, None] * (now * layer @ error)
            layer -= now * np.outer(mean, error)
            bias -= now * error
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype("<f4").tobytes(), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str,
                    rows: int) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows`` labelled documents, chosen by a hash of the id.

    An id with several rows counts once; with several labels it takes the lowest.
    """
    chosen = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(id_column).agg(
        F.min(label_column).alias("_label")).orderBy(F.xxhash64(id_column), id_column).limit(rows)
    found = docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("_text")).join(F.broadcast(chosen), id_column) \
        .groupBy(id_column).agg(F.min("_text").alias("_text"), F.first("_label").alias("_label")).orderBy(id_column).collect()
    return [r["_text"] for r in found], [r["_label"] for r in found]


@lru_cache(maxsize=2)
def scorer(model: QualityModel):
    """A function from a text to the probability of label 1."""
    table = np.frombuffer(model.values, "<f4")
    values = table[:BUCKETS].tolist()

    def word_value(word: bytes) -> float:
        features = word_features(word)
        return sum(values[f] for f in features) / len(features)
    word_values = BoundedCache(word_value).__getitem__

    def score(text: str) -> float:
        words = text.encode("utf-8").split()
        pairs = pair_features(words)
        mean = (sum(map(word_values, words)) + table[pairs].sum(dtype=np.float64)) / max(1, len(words) + len(pairs))
        return float(1 / (1 + np.exp(-np.clip(mean + model.bias, -50, 50))))
    return score


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Double column with the probability of label 1 (null: as an empty text)."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        score = scorer(model)
        return pa.array([score(t.as_py() or "") for t in texts], pa.float64())
    return scored(text)
