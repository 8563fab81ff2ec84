"""Exact search for the largest inner products, by buckets of vector length.

All rows are put into buckets of similar length, longest first.  A row can only
reach a query's k-th best product so far if the cosine between them is at least
that product divided by both lengths.  In each bucket this local threshold
decides how a query looks for candidates: if it is high, the row's largest
coordinates must lie near the query's; else the row must merely be long enough.
Only candidates are multiplied.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.vectors import matrix
from playlake.operators.ids import sorted_positions

SLACK = 1e-9          # room for rounding; it only ever adds candidates
CELLS = 1 << 20       # products held at a time
FOUND = "query_id long, id long, product double"


class Asked:
    """The queries of one block, with their best products so far."""

    def __init__(self, k: int, coordinate_cosine: float, coordinates: int) -> None:
        self.k, self.coordinate_cosine, self.coordinates = k, coordinate_cosine, coordinates
        self.ids, self.length, self.floor = np.empty(0, np.int64), np.empty(0), np.empty(0)
        self.v = np.empty((0, 0))
        self.best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)  # query's place, row id, product

    def add(self, ids: np.ndarray, v: np.ndarray, length: np.ndarray, floor: np.ndarray) -> None:
        width = max(self.v.shape[1], v.shape[1])
        self.v = np.concatenate((resized(self.v, width), resized(v, width)))
        self.ids, self.length, self.floor = (np.concatenate(x) for x in (
            (self.ids, ids), (self.length, length), (self.floor, floor)))

    def visit(self, ids: np.ndarray, v: np.ndarray, length: np.ndarray) -> None:
        """Take a bucket of rows, longest first, into account."""
        v = resized(v, self.v.shape[1])
        reach = self.length * length[0]
        open_ = np.flatnonzero(reach * (1 + SLACK) >= self.floor)
        cosine = np.divide(self.floor, reach, out=np.full(len(reach), -1.0), where=(self.floor > 0) & (reach > 0))
        by_coordinates = cosine[open_] >= self.coordinate_cosine
        self._by_length(open_[~by_coordinates], ids, v, length)
        unit = v / np.maximum(length, 1e-300)[:, None]
        for q in open_[by_coordinates]:
            rows = self._near(q, min(1.0, cosine[q]), unit)
            self._keep(np.array([q]), ids[rows], self.v[q:q + 1] @ v[rows].T)

    def _by_length(self, asked: np.ndarray, ids: np.ndarray, v: np.ndarray, length: np.ndarray) -> None:
        step = max(1, CELLS // len(ids))
        for at in range(0, len(asked), step):
            q = asked[at:at + step]
            least = np.divide(self.floor[q], self.length[q], out=np.zeros(len(q)), where=(self.floor[q] > 0) & (self.length[q] > 0))
            long = np.count_nonzero(length * (1 + SLACK) >= least.min())
            self._keep(q, ids[:long], self.v[q] @ v[:long].T)

    def _near(self, q: int, cosine: float, unit: np.ndarray) -> np.ndarray:
        """Rows whose coordinates allow the cosine, checked where the query is largest."""
        direction = self.v[q] / self.length[q]
        rows = np.arange(len(unit))
        for at in np.argsort(-np.abs(direction))[:self.coordinates]:
            between, wide = math.acos(max(-1.0, min(1.0, direction[at]))), math.acos(cosine)
            low = math.cos(min(math.pi, between + wide)) - SLACK
            high = math.cos(max(0.0, between - wide)) + SLACK
            rows = rows[(unit[rows, at] >= low) & (unit[rows, at] <= high)]
        return rows

    def _keep(self, asked: np.ndarray, ids: np.ndarray, products: np.ndarray) -> None:
        products[ids == self.ids[asked][:, None]] = -np.inf  # a query is no result of its own
        floor = self.floor[asked]
        if len(ids) > self.k:
            floor = np.maximum(floor, np.partition(products, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
        q, row = np.nonzero((products >= floor[:, None]) & (products > -np.inf))
        place, id_, product = (np.concatenate(x) for x in zip(self.best, (asked[q], ids[row], products[q, row])))
        order = np.lexsort((id_, -product, place))
        place, id_, product = place[order], id_[order], product[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        last = rank == self.k - 1
        self.floor[place[last]] = np.maximum(self.floor[place[last]], product[last])
        self.best = tuple(x[rank < self.k] for x in (place, id_, product))

    def result(self) -> pa.RecordBatch:
        place, id_, product = self.best
        return pa.record_batch([self.ids[place], id_, product], names=["query_id", "id", "product"])


def resized(v: np.ndarray, width: int) -> np.ndarray:
    return v[:, :width] if v.shape[1] >= width else np.pad(v, ((0, 0), (0, width - v.shape[1])))


def compare(rows: DataFrame, asks: DataFrame, cells: int, **how) -> DataFrame:
    """The best products of ``asks`` among the ``rows`` of the same ``cell``.
    Each cell's queries reach its task first; rows then pass by, longest first."""
    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asked = None, None
        for batch in batches:
            cell, is_row, ids, length, floor = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            v = matrix(batch.column(5))
            cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (is_row[1:] != is_row[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(cell)]):
                if a < b and cell[a] != current:
                    if asked:
                        yield asked.result()
                    current, asked = cell[a], Asked(**how)
                if a < b and not is_row[a]:
                    asked.add(ids[a:b], v[a:b], length[a:b], floor[a:b])
                elif a < b and len(asked.ids):
                    asked.visit(ids[a:b], v[a:b], length[a:b])
        if asked:
            yield asked.result()

    both = asks.select("cell", F.lit(False).alias("is_row"), "id", "length", "floor", "v").unionByName(
        rows.select("cell", F.lit(True).alias("is_row"), "id", "length", F.lit(0.0).alias("floor"), "v"))
    return both.repartition(cells, "cell").sortWithinPartitions("cell", "is_row", F.desc("length")).mapInArrow(visit, FOUND)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, bucket_rows: int = 8192, block_queries: int = 8192,
                     coordinate_cosine: float = 0.9, coordinates: int = 3) -> DataFrame:
    """The ``k`` largest inner products of each of ``queries`` with ``vectors``
    (both id, v, as :func:`~playlake.llm.vectors.finite_vectors` gives them).

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``product``, largest
    first, ties to the smaller id.  Rows with a query's own id are none of its
    candidates.  A shorter vector counts as filled up with zeros.  If queries
    share an id, the one with the least vector is asked.  Products of whole
    numbers are exact below 2^53.  Empty inputs give an empty result.

    The bucket of the longest rows is searched first, and its k-th product tells
    which further buckets a query needs.  Each pair of a bucket and a block of
    about ``block_queries`` queries is one piece of work, so neither side has to
    fit a task.  From a local cosine threshold of ``coordinate_cosine`` on, a
    query checks its ``coordinates`` largest coordinates.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda sum_, x: sum_ + x * x))
    how = {"k": k, "coordinate_cosine": coordinate_cosine, "coordinates": coordinates}
    rows = sorted_positions(vectors.select("id", "v", length.alias("length")), [F.desc("length"), F.col("id")], "at") \
        .withColumn("bucket", F.floor(F.col("at") / bucket_rows))
    blocks = max(1, math.ceil(queries.count() / block_queries))
    asks = queries.groupBy("id").agg(F.min("v").alias("v")).select(
        "id", "v", length.alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    first = compare(rows.filter("bucket = 0").withColumn("cell", every_block),
                    asks.withColumns({"cell": F.col("block"), "floor": F.lit(float("-inf"))}), blocks, **how).checkpoint()

    buckets = rows.filter("bucket > 0").groupBy("bucket").agg(F.max("length").alias("longest")).checkpoint()
    cells = buckets.count() * blocks
    found = first
    if cells:
        floors = first.groupBy("query_id").agg(F.when(F.count("id") == k, F.min("product")).alias("floor"))
        cell = F.col("bucket") * blocks + F.col("block")
        needed = asks.join(floors, F.col("id") == F.col("query_id"), "left") \
            .withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))) \
            .withColumn("bucket", F.explode(F.sequence(F.lit(1), F.lit(cells // blocks)).cast("array<bigint>"))) \
            .join(buckets, "bucket").filter(F.col("length") * F.col("longest") * (1 + SLACK) >= F.col("floor")) \
            .withColumn("cell", cell)
        asked = needed.select("bucket", "block").distinct()
        found = found.unionByName(compare(rows.join(asked, "bucket").withColumn("cell", cell), needed, cells, **how))
    best = Window.partitionBy("query_id").orderBy(F.desc("product"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "product")
