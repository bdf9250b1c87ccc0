"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one
of its leaves. A query visits leaves best bin first: a priority queue holds
the branches not yet taken, ordered by their centre's distance. How many
leaves a query visits is calibrated on the sample: the number is widened until
the recall against brute force is reached.

Leaves and the queries that visit them meet in cells of bounded size, so a
leaf with a large share of all vectors is searched by many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmpulse.session import materialize

SAMPLE_ROWS = 20_000
BRANCHES = 12
LEAF_ROWS = 60  # sampled vectors at which a branch is no longer divided
RECALL = 0.97  # on the sample; leaves a margin over the 0.9 wanted on all rows
CALIBRATION_QUERIES = 200
CELL_VECTORS, CELL_QUERIES = 20_000, 2_000


@dataclass
class Tree:
    """Branches hold the centres of their children; a child below 0 is leaf ``-child - 1``."""

    centres: list[np.ndarray]
    children: list[list[int]]
    leaf_sizes: list[int]
    visits: int = 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed under."""
        leaves = np.zeros(len(vectors), np.int32)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            nearest = _distances(vectors[rows], self.centres[node]).argmin(1)
            for i, child in enumerate(self.children[node]):
                chosen = rows[nearest == i]
                if child < 0:
                    leaves[chosen] = -child - 1
                elif len(chosen):
                    waiting.append((child, chosen))
        return leaves

    def leaves_for(self, query: np.ndarray, neighbours: int, visits: int | None = None) -> list[int]:
        """Leaves in the order of a best-bin-first walk, at least so many that the sample had enough neighbours there."""
        queue, found, sampled = [(0.0, 0)], [], 0
        while queue and (len(found) < (visits or self.visits) or sampled <= neighbours):
            _, node = heappop(queue)
            if node < 0:
                found.append(-node - 1)
                sampled += self.leaf_sizes[-node - 1]
                continue
            for distance, child in zip(_distances(query[None], self.centres[node])[0].tolist(), self.children[node]):
                heappush(queue, (distance, child))
        return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances by the dot product; good enough to choose branches."""
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)[None]


def nearest(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, distances) of the ``count`` nearest vectors, ties by the smaller id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(1))
    rows = np.arange(len(ids))
    if len(ids) > count:
        rows = np.flatnonzero(distance <= np.partition(distance, count - 1)[count - 1])
    rows = rows[np.lexsort((ids[rows], distance[rows]))][:count]
    return rows, distance[rows]


def fit_tree(sample: np.ndarray, neighbours: int, recall: float = RECALL, seed: int = 3) -> Tree:
    """Divides the sample by k-means until branches are small, then calibrates the number of leaves to visit."""
    rng = np.random.default_rng(seed)
    tree = Tree([], [], [])

    def divide(rows: np.ndarray) -> int:
        distinct = np.unique(sample[rows], axis=0)
        if tree.centres and (len(rows) <= LEAF_ROWS or len(distinct) == 1):
            tree.leaf_sizes.append(len(rows))
            return -len(tree.leaf_sizes)
        centres = distinct[rng.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(10):
            owner = _distances(sample[rows], centres).argmin(1)
            centres = np.stack([sample[rows[owner == i]].mean(0) if (owner == i).any() else centres[i] for i in range(len(centres))])
        owner = _distances(sample[rows], centres).argmin(1)
        used = [i for i in range(len(centres)) if (owner == i).any()]
        node = len(tree.centres)
        tree.centres.append(centres[used])
        tree.children.append([])
        parts = [rows[owner == i] for i in used]
        # Vectors too alike to be told apart stay together.
        tree.children[node] = [divide(part) if len(part) < len(rows) else _leaf(tree, len(part)) for part in parts]
        return node

    divide(np.arange(len(sample)))
    queries = rng.choice(len(sample), min(CALIBRATION_QUERIES, len(sample)), replace=False)
    leaves, ids = tree.leaf_of(sample), np.arange(len(sample))
    others = {q: np.delete(ids, q) for q in queries}
    truth = {q: set(others[q][nearest(sample[q], sample[others[q]], others[q], neighbours)[0]]) for q in queries}
    while tree.visits < len(tree.leaf_sizes):
        hits = sum(np.isin(leaves[list(truth[q])], tree.leaves_for(sample[q], neighbours)).sum() for q in queries if truth[q])
        if hits >= recall * sum(map(len, truth.values())):
            break
        tree.visits += max(1, tree.visits // 4)
    return tree


def _leaf(tree: Tree, rows: int) -> int:
    tree.leaf_sizes.append(rows)
    return -len(tree.leaf_sizes)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _filed(vector: str, tree: Tree) -> Column:
    @F.arrow_udf("int")
    def leaf(batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(_matrix(batch)) if len(batch) else [], pa.int32())
    return leaf(vector)


def _visited(vector: str, tree: Tree, neighbours: int) -> Column:
    @F.arrow_udf("array<int>")
    def leaves(batch: pa.Array) -> pa.Array:
        return pa.array([tree.leaves_for(q, neighbours) for q in (_matrix(batch) if len(batch) else [])], pa.list_(pa.int32()))
    return leaves(vector)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of rows with an id and a finite vector that is not all zeros."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col(id_column).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))


def nearest_neighbours(table: DataFrame, id_column: str, vector_column: str, is_query: Column, neighbours: int = 10,
                       sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(query_id, rank, id, distance): for each id among the query rows, its nearest found other ids.

    Distances are Euclidean in double precision; ties go to the smaller id.
    Vectors that are null, zero or not finite take no part, nor do those of
    another length than most of the sample. An id's repeated rows count as
    candidates each, but as one query.
    """
    vectors = usable_vectors(table, id_column, vector_column)
    sample = [r["vector"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()]
    if not sample:
        return vectors.selectExpr("id as query_id", "0 as rank", "id", "0D as distance").limit(0)
    sizes = [len(v) for v in sample]
    size = max(set(sizes), key=sizes.count)
    tree = fit_tree(np.array([v for v in sample if len(v) == size]), neighbours)
    vectors = vectors.where(F.size("vector") == size)
    filed = materialize(vectors.withColumn("leaf", _filed("vector", tree)), "filed-vectors")
    queries = materialize(vectors.where(is_query).dropDuplicates(["id"]).withColumn(
        "leaf", F.explode(_visited("vector", tree, neighbours))), "vector-queries")
    # Broadcast: one row per leaf, and a tree over the bounded sample has fewer leaves than that has rows.
    parts = filed.groupBy("leaf").agg(F.ceil(F.count("*") / CELL_VECTORS).cast("int").alias("vector_parts")).join(
        queries.groupBy("leaf").agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int").alias("query_parts")), "leaf")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(F.broadcast(parts), "leaf").select(
            "leaf", "id", "vector", F.pmod(F.xxhash64("id", "vector"), own).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)).repartition("leaf", "vector_parts", "query_parts")

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "distance": []}
        if found.num_rows and asked.num_rows:
            ids, matrix = found["id"].to_numpy(), _matrix(found["vector"].combine_chunks())
            for query_id, query in zip(asked["id"].to_pylist(), _matrix(asked["vector"].combine_chunks())):
                own = np.flatnonzero(ids == query_id)
                rows, distance = nearest(query, matrix, ids, neighbours + len(own))
                others = ~np.isin(rows, own)
                out["query_id"] += [query_id] * int(others.sum())
                out["id"] += ids[rows[others]].tolist()
                out["distance"] += distance[others].tolist()
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("distance", pa.float64())]))
    cell = ["leaf", "vector_parts", "query_parts"]
    found = dealt(filed, "vector_parts", "query_parts").groupBy(*cell).cogroup(
        dealt(queries, "query_parts", "vector_parts").groupBy(*cell)).applyInArrow(search, "query_id long, id long, distance double")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "id", "distance")
