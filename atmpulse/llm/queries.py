"""The operations applied to whole tables.

Every function takes the session and the folder of the tables (one
``<name>.parquet`` each) and returns one row per input row or found result.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atmpulse.llm import (byte_bpe, chat_tree, jaccard_join, packing, phrases, quality, repetition, simhash, token_counts,
                          vector_tree, warc)
from atmpulse.llm.url_filter import Rule, judge_urls
from atmpulse.session import checkpoint_root

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 4096
END_TOKEN = 1
QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5  # fold 0 is held out
QUALITY_SAMPLE = 2500  # labelled documents that the classifier learns from
URL_RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
             Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_encode_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = _tokenizer("byte_bpe_50k.json")
    return _table(spark, folder, "documents").select("doc_id", byte_bpe.encode_text("text", vocabulary).alias("ids")).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids("ids", vocabulary).cast("binary"), 256).alias("decoded_sha256"))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens("text", _tokenizer("byte_bpe_50k.json"))
    return _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), counts.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over 4-word shingles and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), "doc_id", "text", shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), "url", URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def document_pieces(docs: DataFrame) -> DataFrame:
    """``doc_id`` with piece, start, length and ids of every piece of its tokens."""
    pieces = packing.token_pieces("text", _tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, END_TOKEN)
    return docs.select("doc_id", F.inline(pieces))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = document_pieces(_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, SEQUENCE_TOKENS)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % QUALITY_FOLDS == 0, F.lit(False))


def document_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Score column for ``docs``, learned from their labelled rows outside the held-out fold."""
    sample = quality.labelled_sample(docs, labels.where(~_held_out()), "doc_id", "text", "quality", QUALITY_SAMPLE)
    return quality.quality_score("text", quality.train_quality_model(*sample))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, and whether it passes."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", _held_out().alias("held_out"), document_quality(docs, _table(spark, folder, "labels")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def run_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition measures and whether it is kept."""
    return _table(spark, folder, "documents").select("doc_id", repetition.judge_repetition("text").alias("m")).select("doc_id", "m.*")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth vector."""
    found = vector_tree.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Digests of every conversation (conv_id, turn, role, text) as read back from the packed prefix trees."""
    vocabulary = _tokenizer("byte_bpe_50k.json")
    back = chat_tree.read_conversations(chat_tree.pack_conversations(rows, vocabulary), vocabulary)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained_texts", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
                       "formatted_chars")


def run_chat_format(spark: SparkSession, folder: str) -> DataFrame:
    """``chat_digests`` of all conversations."""
    return chat_digests(_table(spark, folder, "conversations").select("conv_id", "turn", "role", "text"))


def run_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as archives under the session's shared folder and lists the records read back."""
    archives = warc.new_archive_folder(checkpoint_root(spark))
    warc.write_archives(_table(spark, folder, "pages"), archives, date="2026-01-01T00:00:00Z")
    return warc.read_archives(spark, archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrases.collocations(_table(spark, folder, "documents"), "text", "lang").withColumnRenamed("language", "lang")


def run_jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of 3-word shingles and the group that agrees with it in 90 percent of them."""
    return jaccard_join.jaccard_groups(_table(spark, folder, "documents"), "doc_id", "text", gram_words=3, percent=90) \
        .withColumnRenamed("n_grams", "n_shingles")
