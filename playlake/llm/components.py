"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.stored import stored


def local_stars(count: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) of all nodes below ``count`` that the links connect to a smaller one."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            node = np.flatnonzero(root != np.arange(count))
            return node, root[node]
        root = new


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str, busiest: int = 1000) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row per ``key``.

    The ``busiest`` groups with the most ``members`` are sent to all tasks, so
    the rows of a large group never meet in one.  The others are shuffled; none
    of them has more than 1/``busiest`` of all rows.
    """
    busy = F.broadcast(groups.orderBy(F.desc(members), key).limit(busiest))
    return rows.join(busy, key).unionByName(rows.join(busy, key, "left_anti").join(groups, key))


def joined_in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node with the smallest one that the task's links connect it to."""
    links = np.concatenate([np.empty((0, 2), np.int64), *(
        np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) for batch in batches)])
    nodes, place = np.unique(links, return_inverse=True)
    node, root = local_stars(len(nodes), *place.reshape(-1, 2).T)
    yield pa.record_batch([nodes[node], nodes[root]], names=["node", "root"])


def connected_components(links: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node
    in ``links`` (node, root: two linked nodes in any order) but the roots.

    One task joins up to ``task_links`` links.  With more of them, two steps
    alternate until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours to that.  Each round is
    written to the shared folder.
    """
    stars = stored(links.filter("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(), "links")
    if stars.count() <= task_links:
        return stored(stars.coalesce(1).mapInArrow(joined_in_task, "node long, root long"), "components")
    lowest = F.min("root").alias("low"), F.count(F.lit(1)).alias("links")
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
    before = None
    while (now := stars.select(state.alias("s")).first().s) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(*lowest).withColumn("low", F.least("node", "low"))
        large = join_groups(both.filter("root > node"), low, "node", "links").select(F.col("root").alias("node"), F.col("low").alias("root"))
        low = large.groupBy("node").agg(*lowest)
        small = join_groups(large, low, "node", "links").select(F.explode(F.array(
            F.struct(F.col("node"), F.col("low").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("link")).select("link.*")
        stars = stored(small.filter("node != root").distinct(), "links")
    return stars
