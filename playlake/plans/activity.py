"""Reports straight from the raw activity log: daily use, sessions, pages,
file arrival, repeated rows, and each listener's level history.

All of them are grouped aggregates; Spark combines partial aggregates on the
map side, so a listener or page holding a large share of the rows is reduced
before the shuffle.  Distinct counts use Spark's expand-and-aggregate plan,
which shuffles on (group, value) and so also spreads a hot group.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.keys import has_user, user_id_int
from playlake.functions.timefuncs import MS_PER_HOUR, epoch_ms_to_timestamp_ms, utc_date
from playlake.plans.star import plays, plays_with_user
from playlake.sources.tables import LOG_COLUMNS, read_play_log, read_table

# Path of one day's log file under the log root.
DAILY_LOG_TEMPLATE = "log_data/{yyyy}/{MM}/{yyyy-MM-dd}-events.json"


def _listener(col: str = "userId"):
    return F.when(has_user(col), F.col(col))


def build_daily_active_users(log: DataFrame) -> DataFrame:
    p = plays(log).withColumn("day", utc_date("ts"))
    return p.groupBy("day", "level").agg(
        F.countDistinct(_listener()).alias("active_users"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("sessionId").alias("sessions"),
        (F.sum("length") / F.lit(3600.0)).alias("listening_hours"))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily listeners, plays, sessions and listening hours by level."""
    return build_daily_active_users(read_play_log(spark, root))


def build_session_stats(log: DataFrame) -> DataFrame:
    is_play = F.col("page") == "NextSong"
    return log.groupBy("sessionId", "userId").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(is_play).alias("plays"),
        F.countDistinct(F.when(is_play, F.col("artist")), F.when(is_play, F.col("song"))).alias("distinct_songs"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listening_seconds"),
        F.max("itemInSession").alias("max_item"))


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per (session, listener id as stored): hits, plays, distinct songs, time
    span and listening seconds."""
    return build_session_stats(read_play_log(spark, root))


def build_page_status_summary(log: DataFrame) -> DataFrame:
    return log.groupBy("page", "status", "auth").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct(_listener()).alias("users"),
        F.countDistinct("sessionId").alias("sessions"))


def page_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per page, HTTP status and authentication state."""
    return build_page_status_summary(read_play_log(spark, root))


def file_date(source_file) -> F.Column:
    """Date in a daily log file's name."""
    return F.to_date(F.regexp_extract(source_file, r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")


def build_log_union_daily(log: DataFrame) -> DataFrame:
    late = utc_date("ts") < file_date(F.col("source_file"))
    return log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(late).alias("late_rows"))


def log_union_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per daily log file: rows, first and last event time, rows of earlier days."""
    return build_log_union_daily(read_play_log(spark, root))


def render_daily_path(run_date: date, template: str = DAILY_LOG_TEMPLATE) -> str:
    """Fill the date fields of a daily path template."""
    return (template.replace("{yyyy-MM-dd}", run_date.strftime("%Y-%m-%d"))
            .replace("{yyyy}", run_date.strftime("%Y")).replace("{MM}", run_date.strftime("%m")))


def read_daily_slice(log: DataFrame, run_date: date, template: str = DAILY_LOG_TEMPLATE) -> DataFrame:
    """Rows of the one daily file a run date names; the equality filter on the
    file column is pushed into the Parquet scan."""
    return log.filter(F.col("source_file") == F.lit(render_daily_path(run_date, template)))


def log_daily_slice(spark: SparkSession, root: str, run_date: date = date(2026, 3, 15)) -> DataFrame:
    """All rows of the log file of one run date (default 2026-03-15)."""
    return read_daily_slice(read_play_log(spark, root), run_date)


def build_duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and (for the log) distinct events per input table.

    A table is shuffled once, by the columns that tell its contents apart from
    its files; equal rows and equal contents are then both counted in place.
    """
    parts = []
    for name, df in tables.items():
        content = [c for c in df.columns if (name, c) not in {("play_log", "source_file"), ("song_files", "path")}]
        rows = df.repartition(*content).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        contents = rows.groupBy(*content).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct"))
        distinct = F.count(F.lit(1))
        parts.append(contents.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct_rows"),
            (F.coalesce(F.sum("distinct"), F.lit(0)) if name == "song_files" else distinct).alias("distinct_events"),
            (distinct if name == "song_files" else F.lit(None).cast("long")).alias("distinct_bodies")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in each raw input table."""
    names = ["play_log", "song_files", "i94_records", "sas_label_lines"]
    return build_duplicate_rows_report({n: read_table(spark, root, n) for n in names})


def build_approx_daily_listeners(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    p = plays(log).withColumn("day", utc_date("ts"))
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct(_listener(), rsd).alias("listeners"),
        (F.count_if(F.col("level") == "paid") / F.count(F.lit(1))).alias("paid_share"))


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Daily plays (exact) and listeners (HyperLogLog++ sketch, ~1% error)."""
    return build_approx_daily_listeners(read_play_log(spark, root))


def build_approx_play_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    p = plays(log).filter(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = p.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
    return out.select("level", "plays", *[F.col("q")[i].alias(n) for i, n in
                                           enumerate(["p25", "p50", "p75", "p95"])])


def approx_play_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of play length per level."""
    return build_approx_play_length_quantiles(read_play_log(spark, root))


def build_user_level_history(log: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Validity intervals of each user's level, one row per unbroken run.

    Ordering a listener's plays one by one would put all plays of a very active
    listener in one task.  Instead plays are cut into (user, hour) buckets: the
    window work (previous level, next play) runs per bucket, and only a small
    per-bucket summary is ordered per user to stitch buckets together.
    """
    # Copies of a play count once.  They are found by a digest of the whole row,
    # which takes a fraction of its space in memory and in the shuffle.
    whole = [F.col(c) + F.lit(0.0) if c in ("length", "registration") else F.col(c) for c in LOG_COLUMNS]  # -0.0 equals 0.0
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[v.alias(c) for v, c in zip(whole, LOG_COLUMNS)]), {"ignoreNullFields": "false"}), 256))
    p = plays_with_user(log).filter(F.col("level").isNotNull()).select("userId", "ts", "level", digest.alias("row")).distinct()
    # Plays of one user at one ts with one level are adjacent in the order and
    # always in the same run, so they are counted together.
    e = p.groupBy(user_id_int("userId").alias("user_id"), "ts", "level").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("user_id").isNotNull()) \
        .withColumn("b", F.floor(F.col("ts") / F.lit(bucket_ms)))
    order = [F.col("ts").asc(), F.col("level").asc()]
    key = F.struct("ts", "level")
    wb = Window.partitionBy("user_id", "b").orderBy(*order)
    # Inside a bucket: the previous element, the next play, and the latest
    # run start seen so far (a run starts where the level changes).
    e = e.withColumn("prev_local", F.lag("level").over(wb)) \
        .withColumn("next_local", F.lead("ts").over(wb)) \
        .withColumn("local_start", F.col("prev_local").isNotNull() & (F.col("prev_local") != F.col("level")))
    e = e.withColumn("run_local", F.last(F.when(F.col("local_start"), key), ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # One row per bucket, ordered per user: stitches each bucket to the one
    # before (does its first element start a run? which run is carried in?)
    # and to the one after (the next play after the bucket's last).
    s = e.groupBy("user_id", "b").agg(
        F.min(key).alias("first"), F.max_by("level", key).alias("last_level"),
        F.max(F.when(F.col("local_start"), key)).alias("last_local_start"))
    wu = Window.partitionBy("user_id").orderBy("b")
    prev_last = F.lag("last_level").over(wu)
    s = s.withColumn("first_starts", prev_last.isNull() | (prev_last != F.col("first.level"))) \
        .withColumn("next_first_ts", F.lead("first.ts").over(wu)) \
        .withColumn("bucket_last_start", F.coalesce("last_local_start", F.when(F.col("first_starts"), F.col("first"))))
    s = s.withColumn("carried_in", F.last("bucket_last_start", ignorenulls=True).over(
        wu.rowsBetween(Window.unboundedPreceding, -1)))
    e = e.join(s.select("user_id", "b", "first", "first_starts", "next_first_ts", "carried_in"), ["user_id", "b"]) \
        .withColumn("run", F.coalesce("run_local", F.when(F.col("first_starts"), F.col("first")), "carried_in")) \
        .withColumn("next_ts", F.coalesce("next_local", "next_first_ts"))

    runs = e.groupBy("user_id", "run").agg(
        F.sum("n").alias("plays"),
        F.max_by("next_ts", F.struct("ts", "level")).alias("next_ts"))
    return runs.select(
        "user_id", F.col("run.level").alias("level"),
        epoch_ms_to_timestamp_ms(F.col("run.ts")).alias("valid_from"),
        epoch_ms_to_timestamp_ms(F.col("next_ts")).alias("valid_to"),
        F.col("plays").cast("long").alias("plays"),
        F.col("next_ts").isNull().alias("is_current"))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's subscription level as validity intervals (one row per run)."""
    return build_user_level_history(read_play_log(spark, root))


def _level_changes(log: DataFrame) -> DataFrame:
    """One row per level change: user, time of the first play of the new run,
    old and new level."""
    history = build_user_level_history(log)
    runs = history.filter(F.col("valid_to").isNotNull()) \
        .select("user_id", F.col("level").alias("from_level"), F.col("valid_to").alias("changed_at"))
    # Both sides come from one plan, so Spark reuses its shuffles.
    starts = history.select(
        F.col("user_id").alias("u"), F.col("level").alias("to_level"), F.col("valid_from").alias("started_at"))
    # The next run starts where this one ends, with the other level.
    return runs.join(starts, (runs["user_id"] == starts["u"]) & (runs["changed_at"] == starts["started_at"])
                     & (runs["from_level"] != starts["to_level"]), "inner").drop("u", "started_at")


def build_level_changes_daily(log: DataFrame) -> DataFrame:
    """Per UTC day, listeners changing subscription level: free to paid,
    paid to free, and any other change, taken from the level runs (a change
    happens at the first play of the next run)."""
    changes = _level_changes(log)
    day = F.date_from_unix_date(F.floor(F.unix_millis("changed_at") / F.lit(86_400_000)).cast("int"))
    return changes.groupBy(day.alias("day")).agg(
        F.count_if((F.col("from_level") == "free") & (F.col("to_level") == "paid")).alias("upgrades"),
        F.count_if((F.col("from_level") == "paid") & (F.col("to_level") == "free")).alias("downgrades"),
        F.count_if(~(F.col("from_level").isin("free", "paid") & F.col("to_level").isin("free", "paid")))
        .alias("other_changes"),
        F.countDistinct("user_id").alias("users_changing"))


def build_level_change_listening(log: DataFrame, days: int = 7) -> DataFrame:
    """Per level change, the listener's plays in the ``days`` before it and in
    the ``days`` from it on.

    A range join written as an equi-join: each change is repeated for the day
    numbers its two windows touch, plays are keyed by (user, day), and the
    exact window test runs after the join, so a very active listener is
    spread over day keys instead of meeting every change as one group.
    """
    span = days * 86_400_000
    changes = _level_changes(log).withColumn("at", F.unix_millis("changed_at"))
    day_of = F.floor(F.col("at") / F.lit(86_400_000))
    keyed = changes.withColumn("day", F.explode(F.sequence(day_of - days - 1, day_of + days + 1)))
    plays_by_day = plays_with_user(log).select(
        user_id_int("userId").alias("p_user"), F.col("ts"),
        F.floor(F.col("ts") / F.lit(86_400_000)).alias("p_day"))
    joined = keyed.join(plays_by_day, (keyed["user_id"] == plays_by_day["p_user"])
                        & (keyed["day"] == plays_by_day["p_day"]), "left")
    before = (F.col("ts") >= F.col("at") - span) & (F.col("ts") < F.col("at"))
    after = (F.col("ts") >= F.col("at")) & (F.col("ts") < F.col("at") + span)
    return joined.groupBy("user_id", "changed_at", "from_level", "to_level").agg(
        F.count_if(before).alias("plays_before"), F.count_if(after).alias("plays_after"))


def level_change_listening(spark: SparkSession, root: str) -> DataFrame:
    """Plays in the week before and the week after each level change."""
    return build_level_change_listening(read_play_log(spark, root))


def level_changes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily upgrades, downgrades and listeners changing level."""
    return build_level_changes_daily(read_play_log(spark, root))


def build_session_segments(log: DataFrame, gap_ms: int = 30 * 60 * 1000, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Per (sessionId, listener id as stored): hits, activity segments (a new
    segment starts after more than ``gap_ms`` without a hit), the longest gap
    in seconds and the first and last hit.

    Gaps come from the previous hit, found inside (session, listener, hour)
    buckets and, for a bucket's first hit, from the last hit of the bucket
    before it, so no single window holds a whole busy session.
    """
    hits = log.filter(F.col("ts").isNotNull()).select(
        "sessionId", "userId", "ts", F.floor(F.col("ts") / F.lit(bucket_ms)).alias("b"))
    key = ["sessionId", "userId"]
    wb = Window.partitionBy(*key, "b").orderBy("ts")
    hits = hits.withColumn("prev_local", F.lag("ts").over(wb))
    s = hits.groupBy(*key, "b").agg(F.max("ts").alias("last_ts"))
    s = s.withColumn("prev_bucket_last", F.lag("last_ts").over(Window.partitionBy(*key).orderBy("b")))
    gaps = hits.join(s.select(*key, "b", "prev_bucket_last"), key + ["b"]) \
        .withColumn("gap", F.col("ts") - F.coalesce("prev_local", "prev_bucket_last"))
    return gaps.groupBy(*key).agg(
        F.count(F.lit(1)).alias("hits"),
        (F.count_if(F.col("gap") > gap_ms) + 1).alias("segments"),
        (F.max("gap") / F.lit(1000.0)).alias("max_gap_seconds"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def session_segments(spark: SparkSession, root: str) -> DataFrame:
    """Sessions split at gaps of more than 30 minutes, to find reused or
    shared session numbers."""
    return build_session_segments(read_play_log(spark, root))


def build_listener_retention(log: DataFrame) -> DataFrame:
    days = F.unix_date(utc_date("ts"))
    monday = F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))  # day 0 was a Thursday
    # A listener's weeks are few, however many plays they have.
    weeks = plays_with_user(log).filter(F.col("ts").isNotNull()).groupBy("userId").agg(F.collect_set(monday).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")) \
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")) \
        .agg(F.count(F.lit(1)).alias("active_listeners"))
    # Everyone in a cohort plays in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_listeners"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "active_listeners",
        (F.col("active_listeners") / F.col("cohort_size")).alias("retention"))


def listener_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Of the listeners who first played in a week, how many play in each later week."""
    return build_listener_retention(read_play_log(spark, root))
