"""Daily summaries of plays that can be added up over any range of days.

A summary holds a sketch of the day's listeners and one of its play lengths.
Sketches merge without the log, so reports over weeks and months read a few
kilobytes a day.  Errors of merged sketches are those of a single one: about
0.8 % for listener numbers, and 0.3 % of the plays for the rank of a length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.keys import has_user
from playlake.functions.timefuncs import utc_date
from playlake.plans.star import plays
from playlake.session import new_work_dir, path_exists
from playlake.sources.tables import read_play_log

LISTENER_BITS = 14   # 2^14 registers per listener sketch
LENGTH_ITEMS = 2000  # lengths kept per level of a length sketch


def update_summaries(spark: SparkSession, path: str, log: DataFrame) -> DataFrame:
    """Add the log files that the summaries at ``path`` lack; all summaries.

    There is one row per day and log file that holds plays of it, so a late row
    brings its day up to date without touching earlier files' share.  Files
    already summarised are skipped, and one write adds all new ones.
    """
    new = plays(log).filter(F.col("ts").isNotNull())
    if path_exists(spark, path):
        new = new.join(spark.read.parquet(path).select("source_file").distinct(), "source_file", "left_anti")
    new.groupBy(utc_date("ts").alias("day"), "source_file").agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_agg(F.when(has_user("userId"), F.col("userId")), LISTENER_BITS).alias("listeners"),
        F.kll_sketch_agg_double("length", LENGTH_ITEMS).alias("lengths")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def length_quantile(sketch: str, share: float) -> F.Column:
    """The length at this share of all lengths, NULL if there are none."""
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(share)))


def build_rolling_listeners(summaries: DataFrame, week: int = 7, month: int = 28) -> DataFrame:
    """For each day with plays: plays, listeners and lengths of the ``month``
    days that end with it, and listeners of the last ``week`` of them."""
    days = summaries.select(F.col("day").alias("end")).distinct()
    counted = summaries.withColumn("end", F.explode(F.sequence("day", F.date_add("day", month - 1)))).join(days, "end")
    listeners = lambda sketch: F.hll_sketch_estimate(F.hll_union_agg(sketch))
    recent = F.when(F.datediff("end", "day") < week, F.col("listeners"))
    return counted.groupBy("end").agg(
        F.sum("plays").alias("plays_28d"), listeners(recent).alias("listeners_7d"), listeners("listeners").alias("listeners_28d"),
        F.kll_merge_agg_double("lengths").alias("lengths")).select(
        F.col("end").alias("day"), "plays_28d", "listeners_7d", "listeners_28d", length_quantile("lengths", 0.5).alias("median_length_28d"),
        length_quantile("lengths", 0.95).alias("p95_length_28d"))


def rolling_active_listeners(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Weekly and monthly active listeners and play lengths for every day, from
    summaries stored under ``target``."""
    path = f"{target or new_work_dir(spark, 'summaries')}/daily"
    return build_rolling_listeners(update_summaries(spark, path, read_play_log(spark, root)))
