"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then put into a leaf.
A query visits leaves best bin first: a priority queue holds the branches not
taken, nearest centre first.  How many leaves to visit is calibrated: for some
sample queries the true neighbours are found by comparing them with all
vectors, and visits widen until the leaves seen hold enough of those.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Tree:
    """Centres of a hierarchical k-means tree; leaves are numbered from 0."""

    def __init__(self, vectors: np.ndarray, branches: int, leaf_rows: int, seed: int = 0) -> None:
        self.random = np.random.default_rng(seed)
        self.branches, self.leaf_rows, self.leaves = branches, leaf_rows, 0
        self.centres: list[np.ndarray] = []        # per inner node, its children's centres
        self.children: list[list[int]] = []        # >= 0: inner node, else -1 - leaf
        self.root = self._grow(vectors)

    def _grow(self, vectors: np.ndarray) -> int:
        groups = self._split(vectors) if len(vectors) > self.leaf_rows else None
        if groups is None:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(groups[0])
        self.children.append([])
        self.children[node] = [self._grow(vectors[groups[1] == i]) for i in range(len(groups[0]))]
        return node

    def _split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Centres and each vector's one by k-means; None if they are all alike."""
        centres = np.unique(vectors[self.random.permutation(len(vectors))[:self.branches]], axis=0)
        for _ in range(10):
            label = squared_distances(vectors, centres).argmin(axis=1)
            used = np.unique(label)
            centres = np.array([vectors[label == i].mean(axis=0) for i in used])
        label = squared_distances(vectors, centres).argmin(axis=1)
        used, label = np.unique(label, return_inverse=True)
        return (centres[used], label) if len(used) > 1 else None

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        leaf = np.full(len(vectors), -1 - self.root if self.root < 0 else 0)
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                leaf[rows] = -1 - node
            elif len(rows):
                child = squared_distances(vectors[rows], self.centres[node]).argmin(axis=1)
                waiting += [(c, rows[child == i]) for i, c in enumerate(self.children[node])]
        return leaf

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0, self.root)]
        count = 0
        while queue:
            _, _, node = heapq.heappop(queue)
            while node >= 0:
                distances = squared_distances(query[None], self.centres[node])[0]
                nearest = int(distances.argmin())
                for i, child in enumerate(self.children[node]):
                    if i != nearest:
                        count += 1
                        heapq.heappush(queue, (float(distances[i]), count, child))
                node = self.children[node][nearest]
            yield -1 - node


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T)


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, id_: str, vector: str) -> DataFrame:
    """``id`` and ``v`` (doubles) of all rows whose vector is neither null nor
    zero, has only finite components, and as many of them as most vectors."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_).alias("id"), F.col(vector).cast("array<double>").alias("v")) \
        .filter(F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False)))
    usual = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("v") == usual.length) if usual else rows


def nearest_rows(ids: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int) -> list[tuple[int, float]]:
    """The k nearest (id, Euclidean distance), ties to the smaller id."""
    distance = np.sqrt(np.square(rows - query).sum(axis=1))
    if len(ids) > k:
        near = distance <= np.partition(distance, k - 1)[k - 1]
        ids, distance = ids[near], distance[near]
    best = np.lexsort((ids, distance))[:k]
    return list(zip(ids[best].tolist(), distance[best].tolist()))


def exact_neighbours(vectors: DataFrame, queries: list, k: int) -> DataFrame:
    """``query_id``, ``id``, ``v`` of the k nearest rows of each of a few ``queries``."""
    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ids, rows = batch["id"].to_numpy(), matrix(batch["v"])
                at = {int(i): n for n, i in enumerate(ids)}
                found = [(q.id, i, d, rows[at[i]].tolist()) for q in queries
                         for i, d in nearest_rows(ids, rows, np.array(q.v), k + 1) if i != q.id]
                yield pd.DataFrame(found, columns=["query_id", "id", "distance", "v"])

    near = vectors.mapInPandas(compare, "query_id long, id long, distance double, v array<double>")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "id", "v")


def calibrated_visits(vectors: DataFrame, tree: Tree, queries: list, k: int, recall: float) -> int:
    """The fewest leaves to visit so that ``recall`` of the queries' true neighbours lie in them."""
    truth = exact_neighbours(vectors, queries, k).collect()
    if not truth:
        return tree.leaves
    leaf = tree.leaf_of(np.array([r.v for r in truth]))
    turn = {q.id: {b: n for n, b in enumerate(tree.best_bins(np.array(q.v)), 1)} for q in queries}
    needed = sorted(turn[r.query_id][b] for r, b in zip(truth, leaf.tolist()))
    return needed[min(len(needed), math.ceil(recall * len(needed))) - 1]


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97, sample_rows: int = 20_000,
           calibration_queries: int = 200, branches: int = 8, leaf_rows: int = 64, block_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` (id, v) for each of ``queries`` (id, v).

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``distance`` (Euclidean,
    in double precision), nearest first, ties to the smaller id.  A query's own
    row is no candidate.

    The tree is fitted on about ``sample_rows`` rows, which bounds it; all rows
    are searched.  ``recall`` is aimed at on ``calibration_queries`` rows.  A
    query goes on to further leaves while those visited hold fewer than k
    candidates, so it gets k results unless there are fewer.  A leaf of many
    rows, or one that many queries visit, is divided into blocks of
    ``block_rows`` that are compared in tasks of their own.  Empty inputs give
    an empty result.
    """
    total = vectors.count()
    pick = F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(max(1, total // sample_rows))) == 0
    sample = vectors.filter(pick).toPandas()
    schema = "query_id long, rank int, id long, distance double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], schema)
    tree = Tree(matrix(sample["v"]), branches, leaf_rows)
    one_in = max(1, total // calibration_queries)
    asked = vectors.filter(F.pmod(F.xxhash64("id", F.lit("ask")), F.lit(one_in)) == 0).collect()
    visits = calibrated_visits(vectors, tree, asked, k, recall) if asked else tree.leaves

    @F.pandas_udf("int")
    def leaf(v: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(matrix(v)) if len(v) else [], dtype="int32")

    indexed = vectors.withColumn("leaf", leaf("v"))
    sizes = dict(indexed.groupBy("leaf").count().collect())  # at most one row per leaf of the tree

    @F.pandas_udf("array<int>")
    def leaves(v: pd.Series) -> pd.Series:
        out = []
        for query in matrix(v):
            chosen, rows = [], 0
            for n, bin_ in enumerate(tree.best_bins(query)):
                if n >= visits and rows > k:  # the query's own row may be among them
                    break
                rows += sizes.get(bin_, 0)
                chosen.append(bin_)
            out.append(chosen)
        return pd.Series(out)

    visited = queries.withColumn("leaf", F.explode(leaves("v")))
    asked_of = dict(visited.groupBy("leaf").count().collect())
    lengths = {b: (math.ceil(sizes[b] / block_rows), math.ceil(asked_of.get(b, 1) / block_rows)) for b in sizes}
    large = {b: x for b, x in lengths.items() if x != (1, 1)}

    def blocks(which: int) -> F.Column:
        return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for b, n in large.items() for x in (b, n[which])]), F.col("leaf"))
                          if large else F.lit(None), F.lit(1)).cast("int")

    def mine(which: int):  # one block of the own side, and all of the other's
        own = F.pmod(F.xxhash64("id"), blocks(which)).cast("int")
        other = F.explode(F.sequence(F.lit(0), blocks(1 - which) - 1))
        return own, other

    own, other = mine(0)
    rows = indexed.withColumn("row_block", own).withColumn("query_block", other)
    own, other = mine(1)
    asks = visited.withColumn("query_block", own).withColumn("row_block", other)

    def compare(rows: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asks):
            ids, points = rows["id"].to_numpy(), matrix(rows["v"])
            for query_id, query in zip(asks["id"], matrix(asks["v"])):
                near = nearest_rows(ids, points, query, k + 1)
                found += [(query_id, i, d) for i, d in near if i != query_id][:k]
        return pd.DataFrame(found, columns=["query_id", "id", "distance"])

    keys = ["leaf", "row_block", "query_block"]
    near = rows.groupBy(*keys).cogroup(asks.groupBy(*keys)).applyInPandas(compare, "query_id long, id long, distance double")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "distance")
