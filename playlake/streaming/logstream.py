"""Structured Streaming jobs over daily activity-log files.

The log arrives as one JSON file per day.  Each job reads the folder as a file
stream with a fixed schema, keeps its progress in a checkpoint folder, and
can be stopped and restarted at any point: the file source remembers which
files it has read, and every sink write is either Spark's exactly-once file
sink or an idempotent per-batch write keyed by the batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions.keys import has_user, user_id_int
from playlake.functions.timefuncs import epoch_ms_to_timestamp_ms, utc_date
from playlake.plans.activity import file_date
from playlake.plans import star
from playlake.plans.quality import materialize
from playlake.session import path_exists, shared_root
from playlake.sources.catalogue import CATALOGUE_SCHEMA

LOG_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()), T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()), T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()), T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()), T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()), T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()), T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()), T.StructField("userId", T.StringType()),
    T.StructField("source_file", T.StringType()),
])
EVENT_COLUMNS = [f.name for f in LOG_SCHEMA.fields if f.name != "source_file"]
# Copies of an event arrive at most four days after its date; state is kept
# for at least this long.
MIN_DELAY = timedelta(days=5)


def read_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily log files under ``folder``, at any depth, as a stream, oldest file first.

    ``source_file`` is taken from the rows when present, else from the path
    of the file each row came from (``log_data/YYYY/MM/YYYY-MM-DD-events.json``).
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("latestFirst", "false") \
        .option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.json(folder)
    from_path = F.regexp_extract(F.col("_metadata.file_path"), r"(log_data/\d{4}/\d{2}/[^/]+-events\.json)", 1)
    return df.withColumn("source_file", F.coalesce(F.col("source_file"), from_path))


def _check_delay(delay: timedelta) -> str:
    if delay < MIN_DELAY:
        raise ValueError(f"delay {delay} is shorter than {MIN_DELAY}: copies of an event could be missed")
    return f"{int(delay.total_seconds())} seconds"


def _run(writer, trigger_available_now: bool = True):
    q = (writer.trigger(availableNow=True) if trigger_available_now else writer).start()
    if trigger_available_now:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- hash-keyed fact

def run_songplay_stream(spark: SparkSession, log_stream: DataFrame, song_files: DataFrame,
                        sink: str, checkpoint: str, available_now: bool = True):
    """Append newly arrived plays, matched to the static catalogue, to the
    hash-keyed fact table at ``sink`` (Parquet, exactly once).

    The catalogue is parsed and cut to its match columns once per start and
    checkpointed to the shared folder, so a micro-batch joins stored typed
    records instead of parsing every document again."""
    records = star.catalogue_records(song_files).filter(F.col("song_id").isNotNull()) \
        .select("title", "artist_name", "song_id", "artist_id", "duration")
    shared_root(spark)
    fact = star.build_songplays_keyed(log_stream, records.checkpoint(eager=True))
    writer = fact.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer, available_now)


# ---------------------------------------------------------------- songs that arrive late

def read_song_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue records under ``folder``, at any depth, as a stream, with the
    time each ``arrived``: taken from the record if it says so, else from its file."""
    schema = T.StructType([*CATALOGUE_SCHEMA.fields, T.StructField("arrived", T.TimestampType())])
    songs = spark.readStream.schema(schema).option("recursiveFileLookup", "true").json(folder)
    return songs.withColumn("arrived", F.coalesce("arrived", F.col("_metadata.file_modification_time")))


def run_late_song_stream(spark: SparkSession, log_stream: DataFrame, song_stream: DataFrame, sink: str, checkpoint: str,
                         wait: timedelta = timedelta(days=14), available_now: bool = True, state_partitions: int | None = None):
    """Append each pair of a play and a matching song to the hash-keyed fact at
    ``sink`` once, whichever of the two comes first (Parquet, exactly once).

    A play waits for songs until ``wait`` after the day of its log file and is
    then dropped from the state; songs are kept for good.  Days pass as log
    files arrive, also while no songs do.  Log files come in order of their
    days; one that comes more than a day late is not read.  The state keeps
    the ``state_partitions`` of the first start, by default as many as shuffles have.
    """
    day = F.timestamp_seconds(F.unix_date(file_date(F.col("source_file"))).cast("long") * 86_400)
    log = log_stream.withColumn("file_day", day).withWatermark("file_day", "1 day")
    songs = song_stream.withWatermark("arrived", "1 day")
    pairs = star.build_songplays_keyed(log, songs, "file_day", song_columns=("arrived",))
    in_time = F.col("arrived") <= F.col("file_day") + F.expr(f"INTERVAL '{int(wait.total_seconds())}' SECOND")
    writer = pairs.filter(in_time).select(*star.FACT_COLUMNS).writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    # The log alone moves the time on: by default the slower of both inputs would.
    partitions = "spark.sql.shuffle.partitions"
    settings = {"spark.sql.streaming.multipleWatermarkPolicy": "max", partitions: str(state_partitions or spark.conf.get(partitions))}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return _run(writer, available_now)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


# ---------------------------------------------------------------- idempotent batch output

def _batch_dir(sink: str, batch_id: int) -> str:
    return f"{sink}/batch_id={batch_id}"


def _earlier_batches(spark: SparkSession, sink: str, batch_id: int) -> DataFrame | None:
    """Rows written by earlier batches (a replayed batch never sees its own)."""
    if not path_exists(spark, sink):
        return None
    stored = spark.read.parquet(sink)
    return stored.filter(F.col("batch_id") < batch_id).drop("batch_id")


# ---------------------------------------------------------------- event de-duplication

def dedup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, sink: str, delay: timedelta) -> None:
    """Keep each event of the batch once, with its smallest source file, unless
    an earlier batch already stored it; write the batch's new events."""
    firsts = materialize(batch.groupBy(*EVENT_COLUMNS).agg(F.min("source_file").alias("source_file")))
    bounds = firsts.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"),
                        F.min(file_date(F.col("source_file"))).alias("first_day")).first()
    new = firsts
    stored = _earlier_batches(spark, sink, batch_id)
    if stored is not None and bounds["hi"] is not None:
        # A copy repeats every column but the file, ts included, so only
        # stored events inside the batch's time range can match.  Copies
        # come at most ``delay`` after the event, so stored events older
        # than the batch's first file day minus the delay are never read
        # again: that is how long de-duplication state is kept.
        lo = bounds["lo"]
        if bounds["first_day"] is not None:
            day_ms = int(bounds["first_day"].toordinal() - 719163) * 86_400_000
            lo = max(lo, day_ms - int(delay.total_seconds() * 1000))
        day = F.col("event_day")
        seen = stored.filter(day.between(utc_date(F.lit(lo)), utc_date(F.lit(bounds["hi"])))
                             & F.col("ts").between(lo, bounds["hi"])).select(*EVENT_COLUMNS)
        latest = seen.agg(F.max("ts")).first()[0]
        if latest is not None:
            # Events later than every stored one are new; only the others are compared.
            later = F.coalesce(F.col("ts") > latest, F.lit(True))
            older = firsts.filter(~later)
            cond = None
            for c in EVENT_COLUMNS:
                e = older[c].eqNullSafe(seen[c])
                cond = e if cond is None else cond & e
            new = firsts.filter(later).unionByName(older.join(seen, cond, "left_anti"))
    # Stored by day, so that later batches list and read only the days they may repeat.
    new.select(*LOG_SCHEMA.fieldNames(), utc_date("ts").alias("event_day")) \
        .write.mode("overwrite").option("compression", "zstd").partitionBy("event_day").parquet(_batch_dir(sink, batch_id))


def run_event_dedup(spark: SparkSession, log_stream: DataFrame, sink: str, checkpoint: str,
                    delay: timedelta = MIN_DELAY, available_now: bool = True):
    """Write each distinct event once (first delivery kept) to ``sink``."""
    _check_delay(delay)
    writer = log_stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, bid: dedup_batch(spark, df, bid, sink, delay))
    return _run(writer, available_now)


def read_dedup_output(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch_id", "event_day")


# ---------------------------------------------------------------- latest user level

def _latest_struct(df: DataFrame) -> DataFrame:
    return df.select(user_id_int("userId").alias("user_id"),
                     F.struct("ts", "source_file", "level", "firstName", "lastName", "gender").alias("k"))


def users_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Upsert the batch's listeners into the users table: per user, the play
    with the greatest (ts, file, level, names) wins, whichever batch holds it.

    The table is stored as one version per batch; a batch reads the latest
    version written by an earlier batch and writes its own, so a replay
    overwrites only its own version."""
    plays = star.plays_with_user(batch)
    incoming = _latest_struct(plays).filter(F.col("user_id").isNotNull())
    if path_exists(spark, table):
        versions = spark.read.parquet(table).filter(F.col("batch_id") < batch_id)
        last = versions.agg(F.max("batch_id")).first()[0]
        if last is not None:
            current = versions.filter(F.col("batch_id") == last).select("user_id", "k")
            incoming = incoming.unionByName(current)
    merged = incoming.groupBy("user_id").agg(F.max("k").alias("k"))
    merged.write.mode("overwrite").parquet(_batch_dir(table, batch_id))


def run_users_latest(spark: SparkSession, log_stream: DataFrame, table: str, checkpoint: str,
                     available_now: bool = True):
    """Keep a users table current from the log stream, one row per user."""
    writer = log_stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, bid: users_batch(spark, df, bid, table))
    return _run(writer, available_now)


def read_users_latest(spark: SparkSession, table: str) -> DataFrame:
    versions = spark.read.parquet(table)
    last = versions.agg(F.max("batch_id")).first()[0]
    cur = versions.filter(F.col("batch_id") == last)
    return cur.select("user_id", F.col("k.firstName").alias("first_name"), F.col("k.lastName").alias("last_name"),
                      F.col("k.gender").alias("gender"), F.col("k.level").alias("level"),
                      epoch_ms_to_timestamp_ms(F.col("k.ts")).alias("last_play_time"))


# ---------------------------------------------------------------- hourly plays

def hourly_rollup(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Finished (hour, listener) rows of one batch rolled up per hour.  All
    rows of an hour are finished in the same batch, so the rollup is whole."""
    out = batch.groupBy(F.col("window.start").alias("window_start")).agg(
        F.sum("plays").alias("plays"), F.sum("paid_plays").alias("paid_plays"),
        F.count("listener").alias("listeners"))
    out.write.mode("overwrite").parquet(_batch_dir(sink, batch_id))


def run_hourly_plays(spark: SparkSession, log_stream: DataFrame, sink: str, checkpoint: str,
                     delay: timedelta = MIN_DELAY, available_now: bool = True):
    """Plays per UTC hour, emitted once an hour can no longer change.

    The watermark trails the latest event time by ``delay``; an hour is final
    when the watermark passes its end.  Rows are first counted per (hour,
    listener), which bounds the state by the listeners active in an hour, and
    then rolled up per hour when the hour is emitted.  A bounded replay is
    closed by a last file whose event time lies beyond the last hour plus the
    delay (any page; only plays are counted).
    """
    wm = _check_delay(delay)
    timed = log_stream.withColumn("event_time", epoch_ms_to_timestamp_ms("ts")).withWatermark("event_time", wm)
    # The play filter names the event-time column so that it stays above the
    # watermark: every log row, not only plays, moves event time forward.
    plays = timed.filter(F.when(F.col("event_time").isNotNull(), F.col("page")) == "NextSong") \
        .withColumn("listener", F.when(has_user("userId"), F.col("userId")))
    per_listener = plays.groupBy(F.window("event_time", "1 hour"), "listener").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("level") == "paid").alias("paid_plays"))
    writer = per_listener.writeStream.outputMode("append").option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, bid: hourly_rollup(df, bid, sink))
    return _run(writer, available_now)


def read_hourly_plays(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch_id")
