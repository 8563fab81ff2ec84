"""Users with every version of their attributes, and facts that point to the
version of their time.

The users dimension has a row per attribute set, so joining the fact to it on
the user alone repeats plays.  Versions with a start and an end give each play
exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.keys import user_id_int
from playlake.functions.timefuncs import MS_PER_DAY, epoch_ms_to_timestamp_ms
from playlake.plans import star
from playlake.plans.quality import materialize
from playlake.session import new_work_dir
from playlake.sources.tables import read_play_log, read_song_files

ATTRIBUTES = {"level": "level", "firstName": "first_name", "lastName": "last_name", "gender": "gender"}


def build_user_versions(log: DataFrame) -> DataFrame:
    """One row per unbroken run of a user's attributes, over all log rows:
    ``user_id``, ``version`` from 1, ``from_ms`` and ``to_ms`` (NULL: still
    holds) and the attributes.

    Of rows at the same time the greatest attribute set counts.  A busy
    listener's rows are compared day by day; only the first of each day and
    those that change something are then ordered per user.
    """
    states = log.select(user_id_int("userId").alias("user_id"), "ts", F.struct(*ATTRIBUTES).alias("state")) \
        .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).groupBy("user_id", "ts").agg(F.max("state").alias("state")) \
        .withColumn("day", F.floor(F.col("ts") / MS_PER_DAY))

    def changes(rows: DataFrame, *within: str) -> DataFrame:
        before = F.lag("state").over(Window.partitionBy(*within).orderBy("ts"))
        return rows.withColumn("before", before).filter(~F.col("before").eqNullSafe(F.col("state"))).drop("before")

    order = Window.partitionBy("user_id").orderBy("ts")
    return changes(changes(states, "user_id", "day"), "user_id").select(
        "user_id", F.row_number().over(order).alias("version"), F.col("ts").alias("from_ms"), F.lead("ts").over(order).alias("to_ms"),
        *[F.col(f"state.{c}").alias(name) for c, name in ATTRIBUTES.items()])


def with_valid_version(rows: DataFrame, versions: DataFrame, ts: str = "ts", period_days: int = 32) -> DataFrame:
    """``rows`` with the columns of the user's version that holds at ``ts``
    (epoch milliseconds), NULL where there is none; every row stays one row.

    Versions are repeated for the periods they touch, so a busy listener's rows
    are joined period by period and meet only the versions of that time.
    """
    period = lambda ms: F.floor(ms / (period_days * MS_PER_DAY))
    last = rows.agg(F.max(ts)).first()[0] or 0
    end = F.coalesce(F.col("to_ms") - 1, F.greatest(F.lit(last), F.col("from_ms")))
    spread = versions.withColumnRenamed("user_id", "_user").withColumn(
        "_period", F.explode(F.sequence(period(F.col("from_ms")), period(end))))
    at = F.col(ts)
    holds = (F.col("from_ms") <= at) & (F.col("to_ms").isNull() | (at < F.col("to_ms")))
    return rows.join(spread, (F.col("user_id") == F.col("_user")) & (period(at) == F.col("_period")) & holds, "left") \
        .drop("_user", "_period")


def songplays_user_versions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Fact rows with the listener's attributes at the time of the play; the
    versions are stored as a users table under ``target``."""
    log = read_play_log(spark, root)
    path = f"{target or new_work_dir(spark, 'user_versions')}/users"
    build_user_versions(log).write.mode("overwrite").parquet(path)
    fact = materialize(star.build_songplays_keyed(log, read_song_files(spark, root), "ts").drop("level"))
    out = materialize(with_valid_version(fact, spark.read.parquet(path)))
    if out.count() != fact.count():
        raise RuntimeError(f"{fact.count()} fact rows became {out.count()}: versions of a user overlap")
    return out.select("songplay_id", "start_time", "user_id", "song_id", "session_id", "version",
                      epoch_ms_to_timestamp_ms("from_ms").alias("valid_from"), *ATTRIBUTES.values())
