"""Fingerprints and groups against brute force."""

import random

import numpy as np
import xxhash

from atmpulse.llm import simhash
from atmpulse.llm.components import connected_components


def plain_fingerprint(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, links):
    """Smallest reachable value per value."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {v: find(v) for v in values}


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint():
    for text in ["", " \n", "One", "A b C", "É a\x0bb c\x85d e f g h", "x y " * 400, "the cat sat on the mat " * 9]:
        assert simhash.text_fingerprint(text, 4) == signed(plain_fingerprint(text, 4))


def test_every_close_pair_meets_at_an_anchor():
    rng = random.Random(5)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            b ^= 1 << bit
        row, anchor, nearest = simhash.anchors_in_reach(np.array([a, b], np.uint64).view(np.int64))
        assert set(anchor[(row == 0) & nearest]) & set(anchor[row == 1])


def test_groups_match_brute_force(spark, monkeypatch):
    """Chains, a dense group and far values, also with every anchor split over several tasks."""
    rng = random.Random(7)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    centre = rng.getrandbits(64)
    values |= {centre ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(20, 40)}
    values = sorted(map(signed, values))
    close = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    expected = {v: r for v, r in plain_groups(values, close).items() if any(v in pair for pair in close)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for rows in (50_000, 20):
        monkeypatch.setattr(simhash, "ANCHOR_ROWS", rows)
        links = simhash.fingerprint_links(table)
        assert links.count() < len(close)
        assert {r.node: r.component for r in connected_components(links).collect()} == expected


def test_anchor_with_many_nearest_values_is_split(spark, monkeypatch):
    """No task gets much more than two shares, and all pairs with a nearest value meet."""
    monkeypatch.setattr(simhash, "ANCHOR_ROWS", 100)
    reached = spark.createDataFrame([(v, 1, v % 10 > 0) for v in range(1000)], "fingerprint long, anchor int, nearest boolean")
    parts = {}
    for r in simhash.deal_anchors(reached).collect():
        parts.setdefault(r.part, []).append((r.fingerprint, r.nearest))
    assert max(map(len, parts.values())) < 300
    met = {(a, b) for rows in parts.values() for a, nearest in rows if nearest for b, _ in rows}
    assert met == {(a, b) for a in range(1000) if a % 10 for b in range(1000)}


def test_long_chain_of_edges(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "u long, v long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(n, 0) for n in order}


def test_odd_documents(spark):
    """Null and empty texts share fingerprint 0; repeated rows stay; extra columns do no harm."""
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, None, 1), (3, "", 1), (9, text, 1), (9, text, 1), (7, text.upper(), 1), (8, "quite another text here", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    out = simhash.near_duplicate_groups(docs, "doc_id", "text", 4).collect()
    assert sorted((r.doc_id, r.component_id) for r in out) == [(3, 3), (5, 3), (7, 7), (8, 8), (9, 7), (9, 7)]
    assert simhash.near_duplicate_groups(docs.limit(0), "doc_id", "text", 4).count() == 0
