"""Short codes for vectors: each part of a vector becomes the number of the
nearest entry in that part's codebook.

Every task arranges the parts of its vectors in metric trees.  A tree is built
from the middle: anchors, each the point farthest from the earlier ones, take
the points nearest to them; below, every anchor's points are divided in the
same way, and above, the closest balls are joined up to the root.  A ball keeps
its points' sum and number.  An assignment walks down with the list of entries
that may be nearest to some point of the ball.  Once a single one is left it
owns the ball whole, and the cached sum and number stand for all its points.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.llm.stored import stored
from playlake.llm.vectors import matrix

TREE = pa.struct([("points", pa.list_(pa.float64())), ("sums", pa.list_(pa.float64())), ("radius", pa.list_(pa.float64())),
                  *[(name, pa.list_(pa.int32())) for name in ("rows", "start", "stop", "next")]])
TREE_SQL = "array<struct<points:array<double>,sums:array<double>,radius:array<double>," \
           "rows:array<int>,start:array<int>,stop:array<int>,next:array<int>>>"
SLACK = 1e-9  # room for rounding; it only ever keeps an entry longer


def distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - other).sum(axis=-1))


# ---------------------------------------------------------------- trees

def anchored_groups(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """``rows`` divided among about the square root of their number of anchors."""
    anchors, owner = points[rows[:1]], np.zeros(len(rows), np.int64)
    away = distances(points[rows], anchors[0])
    while len(anchors) ** 2 < len(rows) and away.max() > 0:
        new = points[rows[away.argmax()]]
        # A point within half the way to the new anchor stays with its own.
        may = np.flatnonzero(away > distances(anchors, new)[owner] / 2)
        to_new = distances(points[rows[may]], new)
        nearer = to_new < away[may]
        owner[may[nearer]], away[may[nearer]] = len(anchors), to_new[nearer]
        anchors = np.concatenate((anchors, new[None]))
    return [rows[owner == i] for i in range(len(anchors))]


def divide(points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> np.ndarray | tuple:
    """A tree over ``rows``: an array of rows, or a pair of trees."""
    groups = anchored_groups(points, rows) if len(rows) > leaf_rows else [rows]
    if len(groups) == 1:
        return rows
    nodes = [divide(points, g, leaf_rows) for g in groups]
    size = np.array([len(g) for g in groups], float)
    centre = np.array([points[g].mean(axis=0) for g in groups])
    radius = np.array([distances(points[g], c).max() for g, c in zip(groups, centre)])
    while len(nodes) > 1:
        across = distances(centre[:, None], centre) + radius[:, None] + radius
        np.fill_diagonal(across, np.inf)
        a, b = sorted(divmod(int(across.argmin()), len(nodes)))
        both = (centre[a] * size[a] + centre[b] * size[b]) / (size[a] + size[b])
        radius[a] = max(distances(centre[i], both) + radius[i] for i in (a, b))
        centre[a], size[a], nodes[a] = both, size[a] + size[b], (nodes[a], nodes[b])
        nodes.pop(b)
        centre, size, radius = (np.delete(x, b, axis=0) for x in (centre, size, radius))
    return nodes[0]


def metric_tree(points: np.ndarray, leaf_rows: int) -> dict:
    """The balls in depth-first order: each covers ``rows[start:stop]``, and its
    first child follows it; ``next`` is the ball after its last descendant."""
    rows, start, stop, after = [], [], [], []

    def place(node: np.ndarray | tuple, first: int) -> int:
        ball = len(start)
        start.append(first)
        stop.append(first)
        after.append(ball)
        if isinstance(node, tuple):
            last = place(node[1], place(node[0], first))
        else:
            rows.append(node)
            last = first + len(node)
        stop[ball], after[ball] = last, len(start)
        return last

    place(divide(points, np.arange(len(points)), leaf_rows), 0)
    order = np.concatenate(rows)
    points = points[order]
    before = np.concatenate((np.zeros((1, points.shape[1])), points.cumsum(axis=0)))
    sums = before[stop] - before[start]
    radius = [distances(points[a:b], s / (b - a)).max() for a, b, s in zip(start, stop, sums)]
    return {"points": points.ravel(), "sums": sums.ravel(), "radius": radius, "rows": order, "start": start, "stop": stop, "next": after}


def metric_trees(vectors: DataFrame, parts: int, width: int, block_rows: int, leaf_rows: int) -> DataFrame:
    """One row per block of vectors: the columns other than ``v`` (``kept``)
    and a tree for each part (``trees``), stored for several passes."""
    others = [c for c in vectors.columns if c != "v"]

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, block_rows):
                batch = whole.slice(at, block_rows)
                points = np.pad(v := matrix(batch.column(0)), ((0, 0), (0, parts * width - v.shape[1])))
                trees = [metric_tree(points[:, p * width:(p + 1) * width], leaf_rows) for p in range(parts)]
                kept = pa.StructArray.from_arrays(batch.columns[1:], names=others)
                yield pa.record_batch([pa.ListArray.from_arrays([0, batch.num_rows], kept), pa.array([trees], pa.list_(TREE))],
                                      names=["kept", "trees"])

    schema = T.StructType([T.StructField("kept", T.ArrayType(vectors.select(*others).schema)),
                           T.StructField("trees", T.DataType.fromDDL(TREE_SQL))])
    return stored(vectors.select("v", *others).mapInArrow(build, schema), "metric-trees")


# ---------------------------------------------------------------- assignment

class Tree:
    """One stored tree, as arrays."""

    def __init__(self, stored_tree: pa.StructScalar, width: int) -> None:
        array = lambda name: stored_tree[name].values.to_numpy()
        self.points, self.sums = array("points").reshape(-1, width), array("sums").reshape(-1, width)
        self.radius, self.rows, self.start, self.stop, self.next = map(array, ("radius", "rows", "start", "stop", "next"))

    def owners(self, book: np.ndarray) -> Iterator[tuple[int, int | np.ndarray]]:
        """Balls that cover all points once, each with the entry that owns it,
        or with the nearest entry of each point; ties go to the first entry."""
        # An entry equal to an earlier one is never the first of the nearest.
        waiting = [(0, np.sort(np.unique(book, axis=0, return_index=True)[1]))]
        while waiting:
            ball, entries = waiting.pop()
            start, stop, radius = self.start[ball], self.stop[ball], self.radius[ball]
            away = distances(book[entries], self.sums[ball] / (stop - start))
            entries = entries[away - radius <= (away.min() + radius) * (1 + SLACK) + SLACK]
            if len(entries) == 1:
                yield ball, int(entries[0])
            elif self.next[ball] == ball + 1:
                squares = np.square(self.points[start:stop, None] - book[entries]).sum(axis=2)
                yield ball, entries[squares.argmin(axis=1)]
            else:
                waiting += [(ball + 1, entries), (self.next[ball + 1], entries)]


def trees_of(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.StructArray, list[Tree]]]:
    for batch in batches:
        for kept, trees in zip(batch.column("kept"), batch.column("trees")):
            yield kept.values, [Tree(t, width) for t in trees]


def fit_codebooks(blocks: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """``books`` (part, entry, component) after each entry has been replaced,
    ``rounds`` times, by the mean of its parts, rounded down.  Unused entries stay."""
    parts, entries, width = books.shape
    for _ in range(rounds):
        def add_up(batches: Iterable[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros((parts, entries, width)), np.zeros((parts, entries), np.int64)
            for _, trees in trees_of(batches, width):
                for part, tree in enumerate(trees):
                    for ball, entry in tree.owners(books[part]):
                        start, stop = tree.start[ball], tree.stop[ball]
                        owned = isinstance(entry, int)
                        np.add.at(total[part], entry, tree.sums[ball] if owned else tree.points[start:stop])
                        np.add.at(count[part], entry, stop - start if owned else 1)
            part, entry, at = (x.ravel() for x in np.indices(total.shape))
            yield pa.record_batch([part, entry, at, total.ravel().astype(np.int64), np.repeat(count.ravel(), width)],
                                  names=["part", "entry", "at", "total", "n"])

        sums = blocks.mapInArrow(add_up, "part long, entry long, at long, total long, n long") \
            .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0")
        books = books.copy()
        for row in sums.collect():  # one number per component of the codebooks
            books[row.part, row.entry, row["at"]] = row.total // row.n
    return books


def encode(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """The columns kept with each vector, ``code`` (an entry per part) and
    ``error`` (squared distances to those entries, summed over the parts)."""
    width = books.shape[2]

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept, trees in trees_of(batches, width):
            code, error = np.empty((len(kept), len(trees)), np.int32), np.zeros(len(kept))
            for part, tree in enumerate(trees):
                sorted_code = np.empty(len(kept), np.int32)
                for ball, entry in tree.owners(books[part]):
                    sorted_code[tree.start[ball]:tree.stop[ball]] = entry
                code[tree.rows, part] = sorted_code
                error[tree.rows] += np.square(tree.points - books[part][sorted_code]).sum(axis=1)
            codes = pa.ListArray.from_arrays(np.arange(len(kept) + 1, dtype=np.int32) * len(trees), code.ravel())
            yield pa.record_batch([*kept.flatten(), codes, error.astype(np.int64)], names=[*names, "code", "error"])

    kept = blocks.schema["kept"].dataType.elementType
    names = kept.names
    schema = T.StructType([*kept.fields, T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(nearest, schema)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, block_rows: int = 4096,
             leaf_rows: int = 32) -> tuple[DataFrame, np.ndarray]:
    """``code`` and ``error`` of each of ``vectors`` (id, v: whole numbers, any
    other columns), and the codebooks as an array (part, entry, component).

    Vectors are cut into equal parts, the last one filled up with zeros.  The
    codebooks start with the vectors of the smallest ids.  Rows whose vector is
    not as long as most are left out (ties: the shorter length stays).  Results
    are exact while squared distances and sums stay below 2^53 in a task.
    Equal vectors get equal codes; fewer vectors than ``entries`` give shorter
    codebooks, and an empty table an empty result.  Columns named ``code`` or
    ``error`` are replaced.
    """
    usual = vectors.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual.length if usual else 0
    width = max(1, math.ceil(length / parts))
    vectors = vectors.drop("code", "error").filter(F.size("v") == length)
    first = vectors.orderBy("id", "v").limit(entries).select("v").collect()
    first = np.array([row.v for row in first], float).reshape(len(first), length)
    books = np.pad(first, ((0, 0), (0, parts * width - length))).reshape(-1, parts, width).swapaxes(0, 1)
    blocks = metric_trees(vectors, parts, width, block_rows, leaf_rows)
    books = fit_codebooks(blocks, books, rounds if len(first) else 0)
    return encode(blocks, books), books
