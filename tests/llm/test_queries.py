"""The queries over whole tables, every column compared with a plain computation.

Texts, URLs and chat turns are made up for the test; the tables hold nulls,
empty and very long texts, repeated texts and columns that no query expects.
"""

import random
from base64 import b32encode
from hashlib import sha1, sha256
from os import environ, path
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from atmpulse.llm import queries
from .test_jaccard_join import plain_groups
from .test_phrases import plain_collocations
from .test_repetition import plain

GOOD, BAD = "the river runs past old stone houses where children read long stories".split(), "win cash click now $$$ free prize xxx offer !!!".split()


def made_up_texts():
    rng = random.Random(8)
    texts = [None, "", " \n\t ", "one", "Ünïcode   £5 \U0001f600 x\r\n", "a<|endoftext|>b <|startoftext|>", "word", "word", "x" * 100_000,
             " ".join(f"w{i % 977}" for i in range(30_000))]
    for i in range(150):
        texts.append(" ".join(rng.choices(GOOD if i % 2 else BAD, k=rng.randint(12, 60))) + rng.choice(["", ".\n", "; end"]))
    return texts + [texts[-1] + " more", texts[-1]]


TEXTS = made_up_texts()
URLS = ["http://A.example.net/en/1?x=1", "http://b.example.net/de/", "https://example.com/de/1#f", "http://x.org/fr/a", "http://x.org/en/a", "none", None]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    save("documents", [(i, t, ("en", "fr", None)[i % 3], "s", i, 1.5) for i, t in enumerate(TEXTS)],
         "doc_id long, text string, lang string, source string, n_tokens int, score double")
    save("labels", [(i, i % 2, 0) for i in range(10, 160)], "doc_id long, quality int, toxic int")
    save("pages", [(i, URLS[i % 7], [None, "", "<p>é</p>", f"<p>{i}</p>"][i % 4], "v") for i in range(40)], "page_id long, url string, html string, verdict string")
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=6).round(2).tolist(), 0) for i in range(600)]
    vectors += [(700, None, 0), (800, [0.0] * 6, 0), (601, vectors[3][1], 0), (900, [float("nan")] * 6, 0), (602, vectors[3][1], 0)]
    save("embeddings", vectors, "vec_id long, embedding array<double>, distance int")
    save("conversations", [(c, t, "assistant" if t % 2 else "user", None if c == 2 else f"hello {c // 2} {t} </s>") for c in range(6) for t in range(c + 1)],
         "conv_id long, turn int, role string, text string")
    return root


def rows_of(frame, *names):
    assert frame.columns[:len(names)] == list(names)
    return {tuple(row[:len(names)]) for row in frame.collect()}, frame.count()


def encoded(name):
    tokenizer = Tokenizer.from_file(path.join(environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def test_encode_decode_and_token_counts(spark, folder):
    tokenizer, ids = encoded("byte_bpe_50k.json")
    found, count = rows_of(queries.run_encode_decode(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert count == len(TEXTS) and found == {
        (i, len(t), sha256(np.array(t, "<u4").tobytes()).hexdigest(), sha256(tokenizer.decode(t, skip_special_tokens=False).encode()).hexdigest())
        for i, t in enumerate(ids)}
    found, _ = rows_of(queries.run_token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert found == {(i, len((text or "").encode()), len(t), len(t) > 512) for i, (text, t) in enumerate(zip(TEXTS, ids))}


def test_packing(spark, folder):
    _, ids = encoded("word_bpe_49k.json")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    frame = queries.run_packing(spark, folder)
    pieces = {(i, p, p * 4096, len(part), crc32(np.array(part, "<u4").tobytes())) for i, tokens in enumerate(ids)
              for p, part in enumerate([tokens + [1]][0][a:a + 4096] for a in range(0, len(tokens) + 1, 4096))}
    rows = frame.select(*names, "sequence_id", "offset").collect()
    assert {tuple(r[:5]) for r in rows} == pieces and len(rows) == len(pieces)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(r.length for r in rows) // 4096)


def test_near_duplicates(spark, folder):
    prints = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found, count = rows_of(queries.run_near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id")
    assert count == len(TEXTS) and found == {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_url_filter(spark, folder):
    expected = [("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.example.net", "/de/", "net/", "block"),
                ("example.com", "/de/1", "example.com/de/", "block"), ("x.org", "/fr/a", "org/fr/", "allow"), ("x.org", "/en/a", None, None)]
    expected += [("", "", None, None)] * 2
    found, count = rows_of(queries.run_url_filter(spark, folder), "page_id", "host", "path", "rule", "verdict")
    assert count == 40
    for page_id, host, url_path, rule, verdict in found:
        assert (host, url_path, rule) == expected[page_id % 7][:3] and verdict in (expected[page_id % 7][3] or verdict, "allow", "block")
        assert expected[page_id % 7][3] in (None, verdict)


def test_quality(spark, folder):
    """Good and bad texts use different words, so held-out ones must be told apart."""
    found, count = rows_of(queries.run_quality(spark, folder), "doc_id", "held_out", "score", "predicted")
    assert count == len(TEXTS)
    for doc_id, held_out, score, predicted in found:
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.3)
        assert not 10 <= doc_id < 160 or predicted == doc_id % 2


def test_repetition(spark, folder):
    short = {i: t for i, t in enumerate(TEXTS) if len(t or "") < 10_000}
    found, count = rows_of(queries.run_repetition(spark, folder).drop("gram_share", "line_share"),
                           "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept", "base_failed")
    assert count == len(TEXTS)
    for doc_id, *measures, kept, failed in found:
        if doc_id in short:
            expected = plain(short[doc_id] or "")
            base = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
            assert (*measures, kept, failed) == (*expected[:5], expected[7] and not base, base)


def test_nearest_vectors(spark, folder):
    table = {r.vec_id: np.array(r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
             if r.embedding and np.all(np.isfinite(r.embedding)) and any(r.embedding)}
    found, count = rows_of(queries.run_nearest_vectors(spark, folder), "query_id", "rank", "vec_id", "score")
    assert count == 60
    truth = {(q, rank, v) for q in range(0, 600, 100) for rank, (_, v) in enumerate(
        sorted((float(np.sqrt(((table[q] - x) ** 2).sum())), v) for v, x in table.items() if v != q)[:10], 1)}
    assert len({(q, v) for q, _, v, _ in found} & {(q, v) for q, _, v in truth}) >= 54
    assert all(score == pytest.approx(np.linalg.norm(table[q] - table[v]), abs=1e-12) for q, _, v, score in found)


def test_chat_format(spark, folder):
    talks = {c: [("assistant" if t % 2 else "user", "" if c == 2 else f"hello {c // 2} {t} </s>") for t in range(c + 1)] for c in range(6)}
    found, count = rows_of(queries.run_chat_format(spark, folder), "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    trained = {c: "".join(text for role, text in turns if role == "assistant") for c, turns in talks.items()}
    assert count == 6 and found == {
        (c, len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(), len(trained[c]),
         sha256(trained[c].encode()).hexdigest()) for c, turns in talks.items()}


def test_archives(spark, folder):
    html = {i: [b"", b"", "<p>é</p>".encode(), f"<p>{i}</p>".encode()][i % 4] for i in range(40)}
    first = {data: min(i for i, other in html.items() if other == data) for data in html.values()}
    found, count = rows_of(queries.run_archives(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert count == 40 and found == {
        (i, len(data), b32encode(sha1(data).digest()).decode(), *(("response", None) if first[data] == i else ("revisit", first[data])))
        for i, data in html.items()}


def test_phrases_and_jaccard_groups(spark, folder):
    found, _ = rows_of(queries.run_phrases(spark, folder), "lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert found and found == plain_collocations([(t, ("en", "fr", None)[i % 3]) for i, t in enumerate(TEXTS)], 30)
    found, count = rows_of(queries.run_jaccard_groups(spark, folder), "doc_id", "n_shingles", "component_id")
    assert count == len(TEXTS) and found == plain_groups(list(enumerate(TEXTS)), 3, 90)
