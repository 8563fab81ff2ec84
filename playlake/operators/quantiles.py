"""Exact and approximate quantiles per group, computed without gathering a
group's values in one task.

Exact quantiles count the rows of each distinct value first, so a constant
column is one row.  The distinct values are sorted over all tasks, running
counts give the positions that each of them covers, and the values at the
wanted positions are interpolated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import shared_root


def exact_quantiles(long_df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Quantiles by linear interpolation between closest ranks (position
    ``p * (n - 1)`` from 0 in sorted order) of ``value`` per ``group``.

    NULL and NaN values are ignored.  Returns one row per group with columns
    ``q0, q1, …`` following ``probs``.
    """
    counts = long_df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")) \
        .filter(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    shared_root(long_df.sparkSession)
    # Stored, so that every use sees the same sorted partitions.
    ordered = counts.orderBy("g", "v").withColumns(
        {"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).checkpoint()
    before = F.sum("n").over(Window.partitionBy("part", "g").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    # One row per group and partition that holds some of it.
    parts = ordered.groupBy("g", "part").agg(F.sum("n").alias("rows"))
    earlier = Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("g", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"),
                          F.sum("rows").over(Window.partitionBy("g")).alias("total"))
    first = F.col("start") + F.coalesce(F.col("before"), F.lit(0))
    ranked = ordered.withColumn("before", before).join(starts, ["g", "part"]) \
        .select("g", "v", "total", first.alias("first"), (first + F.col("n") - 1).alias("last"))

    def value_at(position: F.Column) -> F.Column:
        return F.max(F.when(position.between(F.col("first"), F.col("last")), F.col("v")))

    places = [F.lit(p) * (F.col("total") - 1) for p in probs]
    ends = ranked.groupBy("g").agg(
        F.first("total").alias("total"), *[value_at(F.floor(p)).alias(f"lo{i}") for i, p in enumerate(places)],
        *[value_at(F.ceil(p)).alias(f"hi{i}") for i, p in enumerate(places)])
    return ends.select(F.col("g").alias(group), *[
        (F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * (p - F.floor(p))).alias(f"q{i}")
        for i, p in enumerate(places)])


def approx_quantiles(long_df: DataFrame, group: str, value: str, probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a mergeable sketch; the rank error is at most n / accuracy."""
    vals = long_df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    out = vals.groupBy(group).agg(F.percentile_approx(value, probs, accuracy).alias("qs"))
    return out.select(group, *[F.col("qs")[i].alias(f"q{i}") for i in range(len(probs))])
