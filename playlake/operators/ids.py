"""Row identifiers and positions in a global order.

``sorted_positions`` gives every row its 0-based position in a total order
without a window over all rows: Spark range-partitions and sorts the rows
(the sort is split on every order column, so no time bucket or key value has
to fit in one task), each sorted partition is counted, and a row's position
is its partition's offset plus its index inside the partition.  The offsets
table has one row per partition, a bound fixed by the plan, so it is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import shared_root


def surrogate_id(df: DataFrame, name: str) -> DataFrame:
    """A unique 64-bit id per row; its values depend on the partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())


def sorted_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's 0-based position in ``order``.  Rows equal in
    every order column may take their positions in any order."""
    # Checkpointed to the shared folder: the counts and the positions must
    # see the same sorted partitions, even if an executor is lost meanwhile.
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")) \
        .checkpoint(eager=True)
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    # The partition id sits in the high bits of the id; the low bits count
    # rows inside the partition in sorted order.
    index = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return ordered.join(F.broadcast(offsets), "__pid") \
        .withColumn(name, (F.col("__off") + index).cast("long")).drop("__pid", "__mid", "__off")


def consecutive_ids(df: DataFrame, name: str, order: list[Column], start: Column | int = 1) -> DataFrame:
    """Number rows ``start, start+1, …`` following ``order``; the same input
    gets the same numbers on every run."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    return sorted_positions(df, order, "__pos").withColumn(name, (F.col("__pos") + start_col).cast("long")) \
        .drop("__pos")
