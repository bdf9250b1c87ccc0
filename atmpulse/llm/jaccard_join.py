"""Groups of texts whose sets of word n-grams nearly agree (Jaccard similarity).

Two steps, and no link is lost in either:

1. Which texts could link. Similar sets differ in few n-grams, at most a ninth
   of the smaller one's size at 90 percent. Every set is dealt by hash into
   one class more than that, so similar sets have a class in which they are
   equal. Texts that share such a class are put into one pool, directly or
   through others.
2. Which do link. The sets of a pool, each ordered by the same global order,
   are stored in a prefix tree. A set is looked up from the root on; overlaps
   are counted once for all sets below a node, and a subtree is left as soon
   as the n-grams remaining on both sides cannot make up for those missed.

A pool too large for one task is cut into shares, and every two shares meet in
a task. n-grams and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmpulse.llm.components import connected_components
from atmpulse.llm.hash_filter import broadcast_filter
from atmpulse.llm.vocabulary import BoundedCache
from atmpulse.session import materialize

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHARE_GRAMS = 2_000_000  # n-grams in one share of a pool; a task holds two shares

_word_hash = BoundedCache(xxhash.xxh64_intdigest)


def gram_set(text: bytes, gram_words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; fewer words make one n-gram, none make an empty set."""
    words = text.translate(LOWER).split()
    single = np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words))
    if not words:
        return single
    size = min(gram_words, len(words))
    rolled = single[:len(words) - size + 1] + np.uint64(size)
    for shift in range(1, size):
        rolled = rolled * MULTIPLIER + single[shift:len(words) - size + 1 + shift]
    return np.unique(rolled)


def size_levels(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Smallest set size of each level; similar sets lie in one level or in neighbouring ones."""
    levels = [1]
    while levels[-1] < largest:
        levels.append(100 * levels[-1] // percent + 1)
    return np.array(levels)


def class_hashes(grams: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """One hash for each class of the set, dealt as its own level and the one below deal theirs."""
    level = int(np.searchsorted(levels, len(grams), "right"))
    found = []
    for shared in range(max(1, level - 1), level + 1):
        # The smaller of two similar sets has fewer than levels[shared] n-grams; so many may differ:
        smaller = int(levels[shared]) - 1
        classes = smaller * (100 - percent) // percent + 1
        dealt = (grams >> np.uint64(32)) % np.uint64(classes)
        order = np.argsort(dealt, kind="stable")
        ends = np.searchsorted(dealt[order], np.arange(classes + 1, dtype=np.uint64))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(grams[order] * MULTIPLIER ^ grams[order] >> np.uint64(29))))
        content = sums[ends[1:]] - sums[ends[:-1]]
        found.append((content * MULTIPLIER + np.uint64(shared)) * MULTIPLIER + np.arange(classes, dtype=np.uint64))
    return np.concatenate(found)


class PrefixTree:
    """Sets of numbers as paths from the root, each path in ascending order.

    Node k holds the run of numbers ``numbers[starts[k]:starts[k + 1]]``, and
    the sets that end with it. Nodes are listed level by level, and the
    children of a node stand side by side.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        paths = [s.astype(">u4").tobytes() for s in sets]
        order = sorted(range(len(sets)), key=paths.__getitem__)
        shared = [0] * (len(sets) + 1)  # how far each set agrees with the one before it
        for k in range(1, len(sets)):
            a, b = sets[order[k - 1]], sets[order[k]]
            differs = np.flatnonzero(a[:len(b)] != b[:len(a)])
            shared[k] = int(differs[0]) if len(differs) else min(len(a), len(b))
        runs, ended, children, bounds = [], [], [], []
        level = [(0, len(sets), 0)]  # sets from, to, and the depth where the node begins
        while level:
            below = []
            for first, last, depth in level:
                inner = shared[first + 1:last]
                until = min(inner) if inner else len(sets[order[first]])
                runs.append(sets[order[first]][depth:until])
                sizes = self.sizes[order[first:last]]
                bounds.append((int(sizes.min()), int(sizes.max())))
                at = first
                ends = []
                while at < last and self.sizes[order[at]] == until:
                    ends.append(order[at])
                    at += 1
                ended.append(ends)
                cuts = [at, *(k for k in range(at + 1, last) if shared[k] == until), last] if at < last else []
                children.append(len(cuts) - 1 if cuts else 0)
                below += [(a, b, until) for a, b in zip(cuts, cuts[1:])]
            level = below
        self.numbers = np.concatenate(runs)
        lengths = np.array(list(map(len, runs)))
        self.starts = np.cumsum(lengths) - lengths
        self.lengths = lengths
        self.children = np.array(children)
        self.first_child = 1 + np.cumsum(self.children) - self.children
        self.smallest, self.largest = np.array(bounds).T
        self.ended = ended
        self.ends = np.array(list(map(bool, ended)))

    def similar(self, wanted: np.ndarray, present: np.ndarray, percent: int) -> list[int]:
        """The sets whose similarity to ``wanted`` is at least ``percent``.

        ``present`` marks the numbers in ``wanted``, for all numbers that occur.
        """
        size, found = len(wanted), []
        nodes, overlap, depth = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        while len(nodes):
            lengths = self.lengths[nodes]
            offsets = np.cumsum(lengths) - lengths
            places = np.repeat(self.starts[nodes] - offsets, lengths) + np.arange(lengths.sum())
            numbers = self.numbers[places]
            hits = np.concatenate((np.zeros(1, np.int64), np.cumsum(present[numbers])))
            overlap = overlap + hits[offsets + lengths] - hits[offsets]
            depth = depth + lengths
            # What the set looked up still has behind the last number of each node.
            last = self.numbers[np.maximum(self.starts[nodes] + lengths - 1, 0)]
            remaining = np.where(depth > 0, size - np.searchsorted(wanted, last, "right"), size)
            # The best case below a node: a set as long as what remains here, all of which agrees.
            other = np.clip(depth + remaining, self.smallest[nodes], self.largest[nodes])
            best = overlap + np.minimum(remaining, other - depth)
            alive = 100 * best >= percent * (size + other - best)
            ending = np.flatnonzero(self.ends[nodes])
            exact = 100 * overlap[ending] >= percent * (size + depth[ending] - overlap[ending])
            for node in nodes[ending[exact]].tolist():
                found += self.ended[node]
            nodes, overlap, depth = nodes[alive], overlap[alive], depth[alive]
            counts = self.children[nodes]
            rank = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            nodes, overlap, depth = np.repeat(self.first_child[nodes], counts) + rank, np.repeat(overlap, counts), np.repeat(depth, counts)
        return found


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the first set of its group; groups are held together by similar pairs.

    A set is looked up only while that can still join groups: two sets that
    were never looked up need no comparing once they are in one group.
    """
    distinct, counts = np.unique(np.concatenate(sets), return_counts=True)
    # Frequent n-grams first, so that similar sets share long beginnings.
    rank = np.empty(len(distinct), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(distinct))
    ranked = [np.sort(rank[np.searchsorted(distinct, s)]) for s in sets]
    tree = PrefixTree(ranked)
    present = np.zeros(len(distinct), bool)
    group = np.arange(len(sets))
    open_sets = np.ones(len(sets), bool)
    while True:
        left = np.flatnonzero(open_sets)
        names, sizes = np.unique(group[left], return_counts=True)
        if len(names) < 2:
            return group
        main = names[np.argmax(sizes)]
        one = left[np.argmax(group[left] != main)]
        open_sets[one] = False
        present[ranked[one]] = True
        joined = np.unique(group[tree.similar(ranked[one], present, percent)])
        present[ranked[one]] = False
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]


def _pool_links(gram_words: int, percent: int):
    """For partitions sorted by (pool, part): links (u, v) between a pool's sets."""
    def links(batches):
        key, names, sets = None, [], []

        def linked():
            group = link_sets(sets, percent) if len(sets) > 1 else np.arange(len(sets))
            held = np.array(names, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(held), pa.array(held[group])], ["u", "v"])
        for batch in batches:
            for pool, part, name, text in zip(*(batch[c].to_pylist() for c in ("pool", "part", "grams", "text"))):
                if (pool, part) != key:
                    yield linked()
                    key, names, sets = (pool, part), [], []
                names.append(name)
                sets.append(gram_set(text, gram_words))
        yield linked()
    return links


def _describe(texts: pa.Array, gram_words: int, percent: int) -> pa.Array:
    """For every text: the size of its set, the set's hash (null if empty) and its class hashes."""
    levels = size_levels(percent)
    sizes, names, classes = [], [], []
    for item in texts:
        grams = gram_set(item.as_py() or b"", gram_words)
        sizes.append(len(grams))
        names.append(xxhash.xxh3_64_intdigest(grams.tobytes()) if len(grams) else None)
        classes.append(class_hashes(grams, levels, percent).view(np.int64) if len(grams) else np.zeros(0, np.int64))
    offsets = np.concatenate(([0], np.cumsum(list(map(len, classes))))).astype(np.int32)
    return pa.StructArray.from_arrays([
        pa.array(sizes, pa.int64()), pa.array(names, pa.uint64()).view(pa.int64()),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *classes])))], ["n_grams", "grams", "classes"])


def jaccard_groups(docs: DataFrame, id_column: str, text_column: str, gram_words: int = 3, percent: int = 90) -> DataFrame:
    """One row per input row: (``id_column``, n_grams, component_id).

    Texts link when their sets of n-grams have ``100 * intersection >=
    percent * union``; ``component_id`` is the smallest id reachable over
    links, the row's own included. Null, empty and blank texts have no n-grams
    and link with nothing. Repeated rows stay repeated; rows with a null id
    take part like others but name no group.
    """
    @F.arrow_udf("struct<n_grams:bigint,grams:bigint,classes:array<bigint>>")
    def describe(texts: pa.Array) -> pa.Array:
        return _describe(texts, gram_words, percent)
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = materialize(docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), describe(text).alias("d")).select(
        "id", "text_hash", "d.*"), "gram-sets")

    # Pools: sets joined by equal classes. The filter leaves few classes for the join.
    classes = rows.where("grams IS NOT NULL").select("grams", F.explode("classes").alias("class"))
    shared = materialize(classes.groupBy("class").agg(F.min("grams").alias("v"), F.max("grams").alias("u")).where("u > v").drop("u"), "classes")
    wanted = broadcast_filter(shared, "class")

    @F.arrow_udf("array<bigint>")
    def kept(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy()
        passed = wanted.value.may_hold(values.view(np.uint64))
        ends = np.concatenate(([0], np.cumsum(passed)))[np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[passed]))
    touched = rows.where("grams IS NOT NULL").select("grams", F.explode(kept("classes")).alias("class"))
    pools = materialize(connected_components(touched.join(shared, "class").select(F.col("grams").alias("u"), "v")), "pools")

    # One text for every set of a pool, dealt to the tasks that compare its share with another.
    distinct = rows.where("grams IS NOT NULL").groupBy("grams").agg(F.min("text_hash").alias("text_hash"), F.first("n_grams").alias("n_grams"))
    members = materialize(distinct.join(pools.withColumnRenamed("node", "grams"), "grams"), "members")
    shares = members.groupBy("component").agg(F.ceil(F.sum("n_grams") / SHARE_GRAMS).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("grams"), F.col("shares")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("shares") - 1), lambda i: (i != share) | (F.col("shares") == 1))
    dealt = members.join(shares, "component").select("component", "grams", "text_hash", F.explode(F.transform(
        others, lambda i: F.least(i, share) * F.col("shares") + F.greatest(i, share))).alias("part"))
    member_texts = broadcast_filter(members, "text_hash")

    @F.arrow_udf("boolean")
    def is_member(hashes: pa.Array) -> pa.Array:
        return pa.array(member_texts.value.may_hold(hashes.to_numpy().view(np.uint64)))
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("text_hash")).where(is_member("text_hash")).groupBy("text_hash").agg(F.first("text").alias("text"))
    links = dealt.join(texts, "text_hash").select(F.col("component").alias("pool"), "part", "grams", "text").repartition("pool", "part") \
        .sortWithinPartitions("pool", "part").mapInArrow(_pool_links(gram_words, percent), "u long, v long")

    groups = connected_components(links)
    named = rows.select("id", "n_grams", "grams").join(groups, rows["grams"] == groups["node"], "left").withColumn(
        "component", F.coalesce("component", "grams"))
    named = materialize(named.select("id", "n_grams", "component"), "grouped")
    least = named.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(least, "component", "left").select(
        F.col("id").alias(id_column), "n_grams", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
