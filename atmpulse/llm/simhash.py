"""SimHash near-duplicates: fingerprints of texts and the groups they link to.

A fingerprint has 64 bits; two link when at most ``max_bits`` of them differ.
To find links without comparing everything, a fingerprint is cut into three
blocks. Of 4 differing bits at most one lies in some block, so linked
fingerprints have a block that differs in at most one bit. The words of the
binary Golay code (covering radius 3) serve as anchors for each block: every
fingerprint is sent to the anchors within 3 + 1 bits of its block. The anchor
nearest to one of two such fingerprints is always within reach of the other,
so comparing per anchor finds every link. Only links that hold a group
together leave an anchor, never all of its pairs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmpulse.llm.components import connected_components
from atmpulse.session import materialize

BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and width
CODE_BITS, CODE_RADIUS, CHECK_BITS = 23, 3, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_BITS = 4  # what three blocks with one differing bit each way can prove
# Rows of one anchor that make up one share; tasks compare two shares of a fuller anchor.
ANCHOR_ROWS = 50_000


def text_fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """The signed 64-bit fingerprint: each bit as in most shingles' hashes.

    Words are what ASCII white space leaves, with A-Z lower-cased. A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    count = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    begins, stops = starts[:count].tolist(), ends[size - 1:].tolist()
    for at in range(0, count, 1 << 16):
        hashes = np.array([digest(joined[a:b], seed) for a, b in
                           zip(begins[at:at + (1 << 16)], stops[at:at + (1 << 16)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Long column with the fingerprint of a text column (null: as an empty text)."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or "", shingle_words) for t in texts], pa.int64())
    return fingerprints(text)


def _remainder(word: int) -> int:
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - CHECK_BITS
    return word


@lru_cache(maxsize=1)
def _code_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the single bits, and per remainder the bit patterns to each anchor in reach (padded)."""
    single = np.array([_remainder(1 << bit) for bit in range(CODE_BITS)])
    reach: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(CODE_RADIUS + 2):
        for bits in combinations(range(CODE_BITS), weight):
            reach[np.bitwise_xor.reduce(single[list(bits)]) if bits else 0].append(sum(1 << b for b in bits))
    width = max(map(len, reach))
    patterns = np.array([row + [0] * (width - len(row)) for row in reach])
    return single, patterns, np.array(list(map(len, reach)))


def anchors_in_reach(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, nearest) for every anchor within reach; ``nearest`` marks a block's closest anchor."""
    single, patterns, counts = _code_tables()
    rows, anchors, nearest = [], [], []
    unsigned = fingerprints.view(np.uint64)
    for number, (first, width) in enumerate(BLOCKS):
        word = ((unsigned >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        remainder = np.zeros(len(word), np.int64)
        for bit in range(width):
            remainder ^= np.where(word >> bit & 1, single[bit], 0)
        found = counts[remainder]
        row = np.repeat(np.arange(len(word)), found)
        place = np.arange(len(row)) - np.repeat(np.cumsum(found) - found, found)
        rows.append(row)
        anchors.append((number << CODE_BITS) | (word[row] ^ patterns[remainder[row], place]))
        nearest.append(place == 0)  # patterns are listed by weight
    return np.concatenate(rows), np.concatenate(anchors), np.concatenate(nearest)


def _anchor_lists(fingerprints: Column | str) -> Column:
    @F.arrow_udf("array<struct<anchor:int,nearest:boolean>>")
    def lists(batch: pa.Array) -> pa.Array:
        values = batch.to_numpy(zero_copy_only=False)
        row, anchor, nearest = anchors_in_reach(values)
        order = np.argsort(row, kind="stable")
        offsets = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(values)))))
        items = pa.StructArray.from_arrays([pa.array(anchor[order], pa.int32()), pa.array(nearest[order])],
                                           ["anchor", "nearest"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
    return lists(fingerprints)


def group_links(values: np.ndarray, nearest: np.ndarray, max_bits: int, cells: int = 1 << 21):
    """Links (member, smallest member) that hold together the groups of one anchor's distinct values.

    First finds which values have a link at all, then walks only those.
    """
    homes = values[nearest]
    linked = np.zeros(len(values), bool)
    linked_home = np.zeros(len(homes), bool)
    step = max(1, cells // max(1, len(homes)))
    for at in range(0, len(values), step):
        distance = np.bitwise_count(values[at:at + step, None] ^ homes[None, :])
        close = (distance <= max_bits) & (distance > 0)
        linked[at:at + step] = close.any(1)
        linked_home |= close.any(0)
    rest = np.unique(np.concatenate((values[linked], homes[linked_home])))
    members, roots = [], []
    while len(rest):
        # Values are sorted: the first one left is the smallest of its group.
        root, frontier, rest = rest[0], rest[:1], rest[1:]
        while len(frontier) and len(rest):
            close = np.zeros(len(rest), bool)
            step = max(1, cells // len(rest))
            for at in range(0, len(frontier), step):
                left = np.flatnonzero(~close)
                close[left] = (np.bitwise_count(rest[left, None] ^ frontier[None, at:at + step]) <= max_bits).any(1)
            frontier, rest = rest[close], rest[~close]
            members.append(frontier)
            roots.append(np.full(len(frontier), root))
    empty = np.zeros(0, values.dtype)
    return np.concatenate([empty, *members]), np.concatenate([empty, *roots])


def _links_per_anchor(max_bits: int):
    """For partitions sorted by (anchor, part): the links of each anchor's values."""
    def links(batches):
        held: list[pa.RecordBatch] = []

        def flush(batch):
            key = batch["anchor"].to_numpy().astype(np.int64) << 32 | batch["part"].to_numpy()
            value = batch["fingerprint"].to_numpy().view(np.uint64)
            nearest = batch["nearest"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(key)) + 1
            found = [group_links(v, n, max_bits) for v, n in zip(np.split(value, cuts), np.split(nearest, cuts))
                     if len(v) > 1 and n.any()]
            u, v = (np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in zip(*found)) if found \
                else (np.zeros(0, np.int64),) * 2
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

        for batch in batches:
            if not batch.num_rows:
                continue
            # The last anchor of a batch may go on in the next one.
            last = (batch["anchor"][-1].as_py(), batch["part"][-1].as_py())
            same = (batch["anchor"].to_numpy() == last[0]) & (batch["part"].to_numpy() == last[1])
            begins = int(np.argmax(same))
            if begins or held and (held[0]["anchor"][-1].as_py(), held[0]["part"][-1].as_py()) != last:
                yield flush(pa.concat_batches([*held, batch.slice(0, begins)]))
                held = []
            held.append(batch.slice(begins))
        if held:
            yield flush(pa.concat_batches(held))
    return links


def deal_anchors(reached: DataFrame) -> DataFrame:
    """(anchor, part, fingerprint, nearest): the rows that each task compares.

    An anchor's nearest fingerprints are cut into shares of ``ANCHOR_ROWS``,
    and so are all of its fingerprints. Every share of the first kind meets
    every share of the second in a part of its own, where ``nearest`` marks
    the first.
    """
    # Broadcast: the code has 4096 words, so the three blocks have at most 12,288 anchors.
    shares = reached.groupBy("anchor").agg(
        F.greatest(F.lit(1), F.ceil(F.count_if("nearest") / ANCHOR_ROWS)).cast("int").alias("homes"),
        F.ceil(F.count("*") / ANCHOR_ROWS).cast("int").alias("shares"))
    home = F.pmod(F.xxhash64("fingerprint"), F.col("homes")).cast("int")
    share = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("shares")).cast("int")

    def part(home: Column, share: Column, nearest: bool) -> Column:
        return F.struct((home * F.col("shares") + share).alias("part"), F.lit(nearest).alias("nearest"))
    all_homes = F.sequence(F.lit(0), F.col("homes") - 1)
    as_home = F.transform(F.sequence(F.lit(0), F.col("shares") - 1), lambda j: part(home, j, True))
    as_other = F.transform(F.filter(all_homes, lambda i: ~F.col("nearest") | (i != home)), lambda i: part(i, share, False))
    return reached.join(F.broadcast(shares), "anchor").select(
        "anchor", "fingerprint", F.explode(F.when(F.col("nearest"), F.concat(as_home, as_other)).otherwise(as_other)).alias("p")
    ).select("anchor", "p.part", "fingerprint", "p.nearest")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) that connect every group of near fingerprints.

    ``fingerprints`` has distinct values in ``fingerprint``.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    reached = fingerprints.select("fingerprint", F.explode(_anchor_lists("fingerprint")).alias("a")).select(
        "fingerprint", "a.anchor", "a.nearest")
    return deal_anchors(reached).repartition("anchor", "part").sortWithinPartitions("anchor", "part") \
        .mapInArrow(_links_per_anchor(max_bits), "u long, v long").distinct()


def fingerprint_groups(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``distinct``, which has every ``fingerprint`` once, with the smallest fingerprint of its group as ``component``."""
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        *(distinct[c] for c in distinct.columns), F.coalesce("component", "fingerprint").alias("component"))


def near_duplicate_groups(docs: DataFrame, id_column: str, text_column: str, shingle_words: int,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: (``id_column``, fingerprint, component_id).

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Null and empty texts have fingerprint 0. Repeated rows stay
    repeated; rows with a null id take part like others but name no group.
    """
    prints = materialize(docs.select(F.col(id_column).alias("id"),
                                     fingerprint(text_column, shingle_words).alias("fingerprint")), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    labelled = fingerprint_groups(distinct, max_bits)
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = labelled.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def first_of_groups(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near copies.

    That is the row with the smallest id, null ids last; among rows of one id
    a digest over all columns decides. Ids may be null or repeated.
    """
    digest = F.md5(F.to_json(F.struct("*")).cast("binary"))
    rows = docs.select(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), digest.alias("digest")).alias("row"),
                       fingerprint(text_column, shingle_words).alias("fingerprint"))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("row").alias("row")), "distinct-fingerprints")
    first = fingerprint_groups(distinct, max_bits).groupBy("component").agg(F.min("row").alias("row"))
    return docs.withColumn("_digest", digest).join(first.select(F.col("row.digest").alias("_digest")), "_digest", "left_semi") \
        .dropDuplicates(["_digest"]).drop("_digest")
