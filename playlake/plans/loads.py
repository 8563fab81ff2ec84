"""Load jobs: staging reloads, warehouse loads that insert only unseen keys,
the scheduled load gated on quality checks, the lake rebuild into
partitioned Parquet, and incremental per-file loads.

Every job writes under its own folder of the shared root.  Where a job
reports the rows it appends, they are stored first, so the rows it
reports and the rows it appends are the same even though appending changes
what an anti join against the target would return; loads that report
nothing append straight from the anti join.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions.keys import typed_text, user_id_int
from playlake.functions.timefuncs import calendar_parts, epoch_ms_to_timestamp, epoch_seconds
from playlake.operators.quality import enforce, run_query_checks, stack, store_report
from playlake.plans import star
from playlake.plans.lookups import build_event_extract
from playlake.plans.quality import materialize
from playlake.session import holds_files, new_work_dir, path_exists, shared_root
from playlake.sinks.files import read_partitioned, write_parquet, write_partitioned
from playlake.sinks.tables import (LOAD_MODES, conform, create_namespace, dimension_load, ensure_tables, insert_counted, insert_into,
                                   reset_tables, rows_with_new_keys)
from playlake.sources.catalogue import CATALOGUE_SCHEMA, infer_song_json, parse_song_bodies
from playlake.sources.delimited import csv_positional_load
from playlake.sources.logs import read_json_paths
from playlake.sources.tables import read_play_log, read_song_files, table_path

STAGING_EVENTS = T.StructType([
    T.StructField("artist", T.StringType()), T.StructField("auth", T.StringType()),
    T.StructField("firstname", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("iteminsession", T.IntegerType()), T.StructField("lastname", T.StringType()),
    T.StructField("length", T.DoubleType()), T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()), T.StructField("registration", T.LongType()),
    T.StructField("sessionid", T.LongType()), T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("ts", T.LongType()),
    T.StructField("useragent", T.StringType()), T.StructField("userid", T.IntegerType()),
])
STAGING_SONGS = CATALOGUE_SCHEMA


def _fact_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("songplay_id", id_type), T.StructField("start_time", T.TimestampType()),
        T.StructField("user_id", T.IntegerType()), T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.LongType()), T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType())])


SONGPLAYS_HASHED = _fact_schema(T.StringType())
SONGPLAYS_SERIAL = _fact_schema(T.LongType())
USERS = T.StructType([T.StructField("user_id", T.IntegerType()), T.StructField("first_name", T.StringType()),
                      T.StructField("last_name", T.StringType()), T.StructField("gender", T.StringType()),
                      T.StructField("level", T.StringType())])
SONGS = T.StructType([T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
                      T.StructField("artist_id", T.StringType()), T.StructField("year", T.IntegerType()),
                      T.StructField("duration", T.DoubleType())])
ARTISTS = T.StructType([T.StructField("artist_id", T.StringType()), T.StructField("name", T.StringType()),
                        T.StructField("location", T.StringType()), T.StructField("latitude", T.DoubleType()),
                        T.StructField("longitude", T.DoubleType())])
TIME = T.StructType([T.StructField("start_time", T.TimestampType())] +
                    [T.StructField(c, T.IntegerType()) for c in ["hour", "day", "week", "month", "year", "weekday"]])

WAREHOUSE_TABLES = {"staging_events": STAGING_EVENTS, "staging_songs": STAGING_SONGS,
                    "songplays": SONGPLAYS_SERIAL, "users": USERS, "songs": SONGS, "artists": ARTISTS,
                    "time": TIME}
SCHEDULED_TABLES = dict(WAREHOUSE_TABLES, songplays=SONGPLAYS_HASHED)
# Keys a warehouse load checks before appending; the fact's key is compared
# NULL-safely because a play without a listener has a NULL user.
WAREHOUSE_KEYS = {"songplays": (["user_id", "start_time", "session_id"], True), "users": (["user_id"], False),
                  "songs": (["song_id"], False), "artists": (["artist_id"], False),
                  "time": (["start_time"], False)}
SOURCE_FORMATS = ("parquet", "delimited", "json", "json_paths")
# Names in the log of the staging columns whose case differs.
LOG_NAMES = {"firstname": "firstName", "iteminsession": "itemInSession", "lastname": "lastName",
             "sessionid": "sessionId", "useragent": "userAgent", "userid": "userId"}


def new_namespace(spark: SparkSession, job: str) -> str:
    """A fresh namespace for one job run, stored under the shared root."""
    name = f"{job}_{uuid.uuid4().hex[:10]}"
    create_namespace(spark, name, f"{shared_root(spark)}/{name}.db")
    return name


# ---------------------------------------------------------------- staging

def events_for_staging(log: DataFrame) -> DataFrame:
    """Log rows in staging form: lower-case names, listener id as an integer
    ('' gives NULL), sign-up time truncated to whole milliseconds."""
    out = []
    for f in STAGING_EVENTS.fields:
        src = LOG_NAMES.get(f.name, f.name)
        if f.name == "userid":
            c = user_id_int(src)
        elif f.name == "registration":
            c = F.col(src).try_cast("long")
        else:
            c = F.col(src).cast(f.dataType)
        out.append(c.alias(f.name))
    return log.select(*out)


def stage_events(spark: SparkSession, table: str, log: DataFrame) -> None:
    """Empty the events staging table and load every log row into it."""
    insert_into(spark, table, events_for_staging(log), overwrite=True)


def stage_songs(spark: SparkSession, table: str, song_files: DataFrame) -> None:
    """Empty the song staging table and load one row per song file; records
    that are already parsed are taken as they are."""
    insert_into(spark, table, star.catalogue_records(song_files).select(*STAGING_SONGS.names), overwrite=True)


def read_for_staging(spark: SparkSession, path: str, fmt: str, kind: str, sep: str = ",", header_lines: int = 1,
                     json_paths: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Files at ``path``, at any folder depth, as rows of a staging table;
    ``kind`` is ``events`` or ``songs``.

    ``delimited``   text fields by position, in the order ``fields`` (the table's
                    own by default), separated by ``sep``, after ``header_lines``
                    (0 or 1) lines per file; an empty field gives NULL
    ``json``        objects by key name: one per line for events, one per file
                    or line for songs
    ``json_paths``  one object per line, read through one path per column
    ``parquet``     the log table or the table of raw song files
    """
    schema = {"events": STAGING_EVENTS, "songs": STAGING_SONGS}[kind]
    if fmt == "json_paths":
        return read_json_paths(spark, path, json_paths or ["$." + (LOG_NAMES.get(f.name, f.name) if kind == "events" else f.name)
                                                           for f in schema.fields], schema)
    if fmt == "delimited":
        rows = csv_positional_load(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in fields or schema.names]),
                                   sep, header_lines)
    elif fmt == "json":
        names = [LOG_NAMES.get(c, c) if kind == "events" else c for c in schema.names]
        rows = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in names])) \
            .options(multiLine=kind == "songs", recursiveFileLookup=True).json(path).toDF(*schema.names)
    else:
        rows = spark.read.parquet(path)
        return events_for_staging(rows) if kind == "events" else parse_song_bodies(rows)
    return rows.select(*[typed_text(F.when(F.col(f.name) != "", F.col(f.name)), f.dataType).alias(f.name) for f in schema.fields])


def stage_reload(spark: SparkSession, table: str, path: str, fmt: str, kind: str, **options) -> None:
    """Empty a staging table and fill it from files, as :func:`read_for_staging`
    reads them; an unknown format, a path without files and a list of JSON
    paths of the wrong length are refused before the table is touched."""
    if fmt not in SOURCE_FORMATS:
        raise ValueError(f"unknown source format {fmt!r}; expected one of {SOURCE_FORMATS}")
    if not holds_files(spark, path):
        raise FileNotFoundError(f"no files to stage at {path}")
    insert_into(spark, table, read_for_staging(spark, path, fmt, kind, **options), overwrite=True)


def staged_log(events: DataFrame) -> DataFrame:
    """Staged events under the log's own column names, listener ids as text."""
    return events.select(*[F.col(c).alias(LOG_NAMES.get(c, c)) for c in events.columns if c != "userid"],
                         F.col("userid").cast("string").alias("userId"))


def stage_events_reload(spark: SparkSession, root: str) -> DataFrame:
    """Empty the events staging table, reload every log row, return the table."""
    ns = new_namespace(spark, "staging")
    ensure_tables(spark, ns, {"staging_events": STAGING_EVENTS})
    stage_reload(spark, f"{ns}.staging_events", table_path(root, "play_log"), "parquet", "events")
    return spark.table(f"{ns}.staging_events")


def stage_songs_reload(spark: SparkSession, root: str) -> DataFrame:
    """Empty the song staging table, reload one row per song file by key name."""
    ns = new_namespace(spark, "staging")
    ensure_tables(spark, ns, {"staging_songs": STAGING_SONGS})
    stage_reload(spark, f"{ns}.staging_songs", table_path(root, "song_files"), "parquet", "songs")
    return spark.table(f"{ns}.staging_songs")


def star_tables_reset(spark: SparkSession, root: str) -> DataFrame:
    """Load the staging and star tables, drop and recreate them for a full
    reload, and report each table's rows before and after."""
    ns = new_namespace(spark, "star")
    ensure_tables(spark, ns, WAREHOUSE_TABLES)
    warehouse_load_once(spark, ns, read_play_log(spark, root), read_song_files(spark, root))
    before = materialize(_stored_rows(spark, ns, list(WAREHOUSE_TABLES), "rows_before"))
    reset_tables(spark, ns, WAREHOUSE_TABLES)
    return before.join(_stored_rows(spark, ns, list(WAREHOUSE_TABLES), "rows_after"), "table_name")


def _stored_rows(spark: SparkSession, ns: str, tables: list[str], name: str = "stored_rows") -> DataFrame:
    return stack([spark.table(f"{ns}.{t}").agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias(name)) for t in tables])


# ---------------------------------------------------------------- appends

def fact_append(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append rows by column position, without deduplication."""
    insert_into(spark, table, df, overwrite=False)


def fact_append_twice(spark: SparkSession, root: str) -> DataFrame:
    """Append the flagship fact to an empty table twice; return stored rows."""
    ns = new_namespace(spark, "scheduled")
    ensure_tables(spark, ns, {"songplays": SONGPLAYS_HASHED})
    fact = materialize(star.songplays_keyed(spark, root))
    fact_append(spark, f"{ns}.songplays", fact)
    fact_append(spark, f"{ns}.songplays", fact)
    return spark.table(f"{ns}.songplays")


def dimension_load_modes(spark: SparkSession, root: str, modes=("overwrite", "insert")) -> DataFrame:
    """Load the users dimension twice per mode; report stored and distinct rows."""
    for m in modes:
        if m not in ("overwrite", "insert"):
            raise ValueError(f"unknown load mode {m!r}")
    ns = new_namespace(spark, "dims")
    users = materialize(star.dim_users(spark, root))
    parts = []
    for m in modes:
        table = f"{ns}.users_{m}"
        ensure_tables(spark, ns, {f"users_{m}": USERS})
        dimension_load(spark, table, users, m)
        dimension_load(spark, table, users, m)
        stored = spark.table(table)
        parts.append(stored.agg(F.lit(m).alias("mode"), F.count(F.lit(1)).alias("stored_rows"))
                     .join(stored.distinct().agg(F.lit(m).alias("mode"), F.count(F.lit(1)).alias("distinct_rows")),
                           "mode"))
    return stack(parts)


def insert_missing(spark: SparkSession, table: str, incoming: DataFrame, keys: list[str],
                   null_safe: bool = False) -> DataFrame:
    """Append the incoming rows whose key the table does not hold yet; return
    the appended rows.  Stored rows are never changed; rerunning with the
    same rows appends nothing."""
    new = materialize(rows_with_new_keys(incoming, spark.table(table), keys, null_safe))
    insert_into(spark, table, new, overwrite=False)
    return new


def last_id(spark: SparkSession, table: str) -> int:
    """The greatest stored fact id, 0 for an empty table."""
    return spark.table(table).agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0]


def append_with_ids(spark: SparkSession, table: str, rows: DataFrame) -> int:
    """Append fact rows with new unique 64-bit ids above the stored maximum;
    the number of rows.

    The id is the stored maximum plus one plus a per-partition offset, so it
    needs no extra pass over the rows; every row is written once, so each
    gets exactly one id even when a task is retried."""
    start = last_id(spark, table) + 1
    ids = rows.withColumn("songplay_id", F.monotonically_increasing_id() + F.lit(start))
    return insert_counted(spark, table, ids.select(*star.FACT_COLUMNS))


# ---------------------------------------------------------------- warehouse load

def _title_matched_from_staging(se: DataFrame, ss: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Staged plays paired with the staged songs of their title, without plays
    whose key the ``stored`` fact holds.

    All pairs of a play have its key, so it is looked for before the pairing,
    where a play is one row, and only among stored rows of the same period."""
    p = se.filter(F.col("page") == "NextSong").select(
        "song", epoch_ms_to_timestamp("ts").alias("start_time"), F.col("userid").alias("user_id"), "level",
        F.col("sessionid").alias("session_id"), "location", F.col("useragent").alias("user_agent"))
    if stored is not None:
        start = F.unix_seconds("start_time")
        first, last = p.agg(F.min(start), F.max(start)).first()
        period = F.col("start_time").between(*[F.timestamp_seconds(F.lit(s).cast("long")) for s in (first, last)])
        p = rows_with_new_keys(p, stored.filter(period | F.col("start_time").isNull()), *WAREHOUSE_KEYS["songplays"])
    return star.pair_by_title(p, ss).select(*star.FACT_COLUMNS[1:])


def _staged_dimensions(se: DataFrame, ss: DataFrame) -> dict[str, DataFrame]:
    """Rows of the four dimensions.  Songs and artists still hold repeated records:
    a later load brings few new ones, so it compares them with the stored keys first."""
    users = se.filter((F.col("page") == "NextSong") & F.col("userid").isNotNull()).select(
        F.col("userid").alias("user_id"), F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"), "gender", "level").distinct()
    songs = ss.filter(F.col("song_id").isNotNull()).select("song_id", "title", "artist_id", "year",
                                                            "duration")
    artists = ss.filter(F.col("artist_id").isNotNull()).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    seconds = se.filter(F.col("ts").isNotNull()).select((epoch_seconds("ts") * 1000).alias("ts")).distinct()
    parts = calendar_parts("ts")
    time = seconds.select(epoch_ms_to_timestamp("ts").alias("start_time"),
                          *[parts[k].alias(k) for k in ["hour", "day", "week", "month", "year", "weekday"]])
    return {"users": users, "songs": songs, "artists": artists, "time": time}


def warehouse_load_once(spark: SparkSession, ns: str, log: DataFrame, song_files: DataFrame) -> dict[str, int]:
    """One warehouse run: replace both staging tables, then append to each
    target only rows whose key it does not hold; the rows added per table.

    The two staging reloads, and then the five target appends, are
    independent, so each group is submitted as concurrent Spark jobs.  New rows
    are appended straight from the anti join (appending to a table while
    reading it is safe) and counted on their way."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        staged = [pool.submit(stage_events, spark, f"{ns}.staging_events", log),
                  pool.submit(stage_songs, spark, f"{ns}.staging_songs", song_files)]
        for f in staged:
            f.result()
    se, ss = spark.table(f"{ns}.staging_events"), spark.table(f"{ns}.staging_songs")
    dimensions = _staged_dimensions(se, ss)

    def load(name: str) -> int:
        table = f"{ns}.{name}"
        stored = spark.table(table)
        if name == "songplays":
            # An empty fact takes all plays; they need not be moved to compare them.
            return append_with_ids(spark, table, _title_matched_from_staging(se, ss, None if stored.isEmpty() else stored))
        new = rows_with_new_keys(dimensions[name], stored, *WAREHOUSE_KEYS[name])
        return insert_counted(spark, table, new.distinct() if name in ("songs", "artists") else new)

    names = ["songplays", *dimensions]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(load, names)))


def warehouse_star_load(spark: SparkSession, root: str, runs: int = 2, namespace: str | None = None) -> DataFrame:
    """Stage and load the warehouse star schema twice; rows added per run and
    table (the second run adds nothing).  With a ``namespace`` the tables
    outlive the job, and a later one adds only what they lack."""
    ns = namespace or new_namespace(spark, "warehouse")
    create_namespace(spark, ns, f"{shared_root(spark)}/{ns}.db")
    ensure_tables(spark, ns, WAREHOUSE_TABLES)
    log, songs = read_play_log(spark, root), read_song_files(spark, root)
    report = []
    for run in range(1, runs + 1):
        for table, n in warehouse_load_once(spark, ns, log, songs).items():
            report.append((run, table, n))
    return spark.createDataFrame(report, "run int, table_name string, rows_added bigint")


def daily_star_increment(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    """Run the warehouse load once per daily log file in date order (each run
    stages that file's rows and the whole catalogue); stored rows per table.

    The log is split by file and the catalogue parsed once, before the first
    run.  With a ``namespace`` the tables outlive the job; a file that is
    loaded again adds nothing."""
    ns = namespace or new_namespace(spark, "daily")
    create_namespace(spark, ns, f"{shared_root(spark)}/{ns}.db")
    ensure_tables(spark, ns, WAREHOUSE_TABLES)
    work = new_work_dir(spark, "daily_files")
    read_play_log(spark, root).withColumn("file", F.col("source_file")).repartitionByRange("file", "ts") \
        .write.partitionBy("file").parquet(f"{work}/log")
    parse_song_bodies(read_song_files(spark, root)).write.parquet(f"{work}/songs")
    log, songs = spark.read.parquet(f"{work}/log"), spark.read.parquet(f"{work}/songs")
    # The file list is one short name per day.
    for row in log.select("file").distinct().orderBy("file").collect():
        warehouse_load_once(spark, ns, log.filter(F.col("file") == row.file).drop("file"), songs)
    return _stored_rows(spark, ns, ["songplays", "users", "songs", "artists", "time"])


def stage_json_paths(spark: SparkSession, table: str, path: str, json_paths: list[str]) -> DataFrame:
    """Empty the events staging table and load JSON lines through an ordered
    path list, one path per staging column; returns the table."""
    stage_reload(spark, table, path, "json_paths", "events", json_paths=json_paths)
    return spark.table(table)


def second_title_load(spark: SparkSession, table: str, incoming: DataFrame) -> DataFrame:
    """Second warehouse fact load: append the incoming plays whose (user,
    start second, session) no stored row has, compared NULL-safely, with new
    ids above the stored maximum; returns the appended rows without ids."""
    keys, null_safe = WAREHOUSE_KEYS["songplays"]
    before = last_id(spark, table)
    append_with_ids(spark, table, rows_with_new_keys(incoming, spark.table(table), keys, null_safe))
    # Read back by their ids instead of being stored a second time.
    return spark.table(table).filter(F.col("songplay_id").between(before + 1, last_id(spark, table))).select(*incoming.columns)


def user_guard_rows(stored: DataFrame, incoming: DataFrame, spread: int = 16) -> DataFrame:
    """The literal guard of the original warehouse load: ``user_id NOT IN``
    the users of stored plays whose user, start time and session are all
    known.  An empty set lets every row through; otherwise a NULL user never
    passes.  Written as an emptiness test plus an anti join, so the stored
    users are shuffled rather than broadcast whatever their number.  Each of
    them is repeated for ``spread`` shares of the incoming plays, so a listener
    with very many plays is spread over as many tasks."""
    users = stored.filter(F.col("user_id").isNotNull() & F.col("start_time").isNotNull()
                          & F.col("session_id").isNotNull()).select(F.col("user_id").alias("__u")).distinct()
    if users.limit(1).count() == 0:
        return incoming
    users = users.withColumn("__share", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    share = F.pmod(F.xxhash64("start_time", "session_id"), F.lit(spread)).cast("int")
    return incoming.filter(F.col("user_id").isNotNull()).join(
        users, (F.col("user_id") == F.col("__u")) & (share == F.col("__share")), "left_anti")


# ---------------------------------------------------------------- scheduled load

def load_scheduled_tables(spark: SparkSession, ns: str, log: DataFrame, songs: DataFrame) -> None:
    """Create missing tables, stage the inputs, append the fact rows whose id
    is not stored yet, and replace the dimensions.  Loading the same inputs
    again changes nothing."""
    ensure_tables(spark, ns, SCHEDULED_TABLES)
    stage_events(spark, f"{ns}.staging_events", log)
    stage_songs(spark, f"{ns}.staging_songs", songs)
    insert_missing(spark, f"{ns}.songplays", star.build_songplays_keyed(log, songs), ["songplay_id"])
    dimension_load(spark, f"{ns}.users", star.build_dim_users(log))
    dimension_load(spark, f"{ns}.songs", star.build_dim_songs(songs))
    dimension_load(spark, f"{ns}.artists", star.build_dim_artists(songs))
    dimension_load(spark, f"{ns}.time", star.build_time_from_fact(spark.table(f"{ns}.songplays")))


def run_checked_star_load(spark: SparkSession, root: str, ns: str, report_path: str,
                          raise_on_failure: bool = True) -> DataFrame:
    """Load the scheduled tables, then run the four load checks.  The report is
    written first; then the run fails (``QualityGateFailed``) if any check failed."""
    load_scheduled_tables(spark, ns, read_play_log(spark, root), read_song_files(spark, root))

    def not_empty(t):
        return spark.table(f"{ns}.{t}").limit(1).agg(
            F.lit("not_empty").alias("check_name"), F.lit(t).alias("table_name"),
            F.count(F.lit(1)).cast("long").alias("observed"), F.lit(1).cast("long").alias("expected"))
    unique = spark.table(f"{ns}.songplays").groupBy("songplay_id").agg(F.count("songplay_id").alias("n")) \
        .agg(F.lit("unique_key").alias("check_name"), F.lit("songplays").alias("table_name"),
             F.max("n").cast("long").alias("observed"), F.lit(1).cast("long").alias("expected"))
    report = stack([not_empty("staging_songs"), not_empty("staging_events"), not_empty("songplays"), unique]) \
        .withColumn("passed", F.coalesce(F.col("observed") == F.col("expected"), F.lit(False)))
    stored = store_report(report, report_path)
    return enforce(stored) if raise_on_failure else stored


def checked_star_load(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled load with its check report; ``run_checked_star_load``
    raises after writing the report when a check fails."""
    ns = new_namespace(spark, "scheduled")
    path = f"{new_work_dir(spark, 'checked_load')}/report"
    return run_checked_star_load(spark, root, ns, path, raise_on_failure=False)


# Checks of the scheduled tables: query text, table, expected value.
SCHEDULED_CHECKS = [
    *[("SELECT count(*) FROM (SELECT 1 FROM {} LIMIT 1)", t, 1) for t in ("staging_songs", "staging_events", "songplays")],
    ("SELECT max(n) FROM (SELECT count(songplay_id) AS n FROM songplays GROUP BY songplay_id)", "songplays", 1),
    ("SELECT max(n) FROM (SELECT count(user_id) AS n FROM users GROUP BY user_id)", "users", 1),
    ("SELECT count(*) FROM songs WHERE duration IS NULL OR NOT duration > 0", "songs", 0),
    ("SELECT count(*) FROM songplays WHERE user_id = -9999", "songplays", 0),
    ("SELECT max(rating) FROM songplays", "songplays", 0),
]


def caller_quality_checks(spark: SparkSession, root: str, checks: list[tuple[str, str, int]] | None = None,
                          namespace: str | None = None) -> DataFrame:
    """Load the scheduled tables and run any list of checks on them, each a
    query text with its table and expected value; the report is stored."""
    ns = namespace or new_namespace(spark, "scheduled")
    create_namespace(spark, ns, f"{shared_root(spark)}/{ns}.db")
    load_scheduled_tables(spark, ns, read_play_log(spark, root), read_song_files(spark, root))
    report = run_query_checks(spark, ns, *zip(*(checks or SCHEDULED_CHECKS)))
    return store_report(report, f"{new_work_dir(spark, 'caller_checks')}/report")


# ---------------------------------------------------------------- lake

LAKE_PARTITIONS = {"songs": ["year", "artist_id"], "time": ["year", "month"], "songplays": ["year", "month"]}
# Columns that split a large partition folder across write tasks.
LAKE_SPREAD = {"songs": ["song_id"], "time": ["timestamp"], "songplays": ["session_id", "song_id"]}


def build_lake(spark: SparkSession, log: DataFrame, song_files: DataFrame, out_root: str) -> DataFrame:
    """Rebuild the five lake tables under ``out_root`` (overwriting them) and
    report each table's rows read back from storage."""
    # Stored first: partitioned writes read their input several times.
    records = materialize(parse_song_bodies(song_files))
    tables = {
        "songs": star.build_dim_songs(records).select("song_id", "title", "duration", "year", "artist_id"),
        "artists": star.build_dim_artists(records),
        "users": star.build_dim_users(log),
        "time": star.build_time_from_plays(log),
        "songplays": materialize(star.build_songplays_by_title_artist(log, records)),
    }
    for name, df in tables.items():
        path = f"{out_root}/{name}"
        if name in LAKE_PARTITIONS:
            write_partitioned(df, path, LAKE_PARTITIONS[name], spread_by=LAKE_SPREAD[name])
        else:
            write_parquet(df, path, mode="overwrite")
    # Counting needs no partition values, whose search is slow for very many folders.
    stored = spark.read.option("recursiveFileLookup", "true")
    return stack([stored.schema(tables[n].schema).parquet(f"{out_root}/{n}").agg(F.lit(n).alias("table_name"),
                                                                               F.count(F.lit(1)).alias("row_count"))
                  for n in ["songs", "artists", "users", "time", "songplays"]])


def lake_star_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the five star-schema lake tables and report their row counts."""
    return build_lake(spark, read_play_log(spark, root), read_song_files(spark, root),
                      target or new_work_dir(spark, "lake"))


def write_songs_partitioned(spark: SparkSession, songs: DataFrame, path: str) -> DataFrame:
    """Write songs partitioned by year then artist, replacing the path's
    content, and read the table root back with the partition columns typed."""
    out = songs.select("song_id", "title", "duration", "year", "artist_id")
    write_partitioned(out, path, ["year", "artist_id"], spread_by=["song_id"])
    schema = T.StructType([T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
                           T.StructField("duration", T.DoubleType()), T.StructField("year", T.IntegerType()),
                           T.StructField("artist_id", T.StringType())])
    return read_partitioned(spark, path, schema, ["year", "artist_id"])


def partitioned_songs_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Songs dimension written partitioned by (year, artist) and read back."""
    path = f"{target or new_work_dir(spark, 'lake_songs')}/songs"
    # Stored first: a partitioned write reads its input several times.
    return write_songs_partitioned(spark, materialize(star.dim_songs(spark, root)), path)


def song_json_infer_scan(spark: SparkSession, root: str) -> DataFrame:
    """All song documents under an inferred schema, records repeated across
    files removed."""
    return infer_song_json(read_song_files(spark, root), new_work_dir(spark, "song_json")).distinct()


# ---------------------------------------------------------------- keyed upsert

UPSERT_RECORD = "version int, source_file string, bucket long, folder string"


def current_buckets(record: DataFrame) -> dict[int, str]:
    """The folder that holds the newest rows of each bucket; one entry per bucket."""
    newest = record.filter(F.col("bucket").isNotNull()).groupBy("bucket").agg(F.max_by("folder", "version").alias("folder"))
    return {r.bucket: r.folder for r in newest.collect()}


def upsert_files(spark: SparkSession, table_root: str, extract: DataFrame, bucket_sessions: int = 10_000) -> DataFrame:
    """Merge extract rows of files not merged yet into the session-item table.

    The table is kept in buckets of ``bucket_sessions`` successive session
    numbers.  A merge reads and writes only the buckets its files touch, into a
    folder of its own, and then records the merged files and those buckets in
    one write.  The newest recorded folder of each bucket makes up the table,
    so a merge that broke off is never read, and files already recorded are
    skipped.  Merging several pending files at once gives the same table as
    merging them one by one in file order, because a later file always wins a key.
    """
    record_path = f"{table_root}/merges"
    known = path_exists(spark, record_path)
    record = spark.read.schema(UPSERT_RECORD).parquet(record_path) if known else spark.createDataFrame([], UPSERT_RECORD)
    pending = extract.join(record.select("source_file"), "source_file", "left_anti") if known else extract
    key = ["session_id", "session_item_number"]
    columns = [*key, "artist_name", "song_title", "song_length", "source_file", "ts"]
    rows = materialize(pending.select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("session_item_number"),
        F.col("artist").alias("artist_name"), F.col("song").alias("song_title"), F.col("length").alias("song_length"), "source_file", "ts"))
    bucket = F.coalesce(F.floor(F.col("session_id") / bucket_sessions), F.lit(-1))
    touched = [r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()]
    buckets = current_buckets(record)
    stored = lambda numbers: spark.read.schema(rows.schema).parquet(*[f"{table_root}/{buckets[n]}/bucket={n}" for n in numbers])
    if touched:
        before = [n for n in touched if n in buckets]
        merged = (rows.unionByName(stored(before)) if before else rows).groupBy(*key).agg(
            F.max(F.struct("source_file", "ts", "artist_name", "song_title", "song_length")).alias("w"))
        version = (record.agg(F.max("version")).first()[0] or 0) + 1
        folder = f"version-{version}-{uuid.uuid4().hex[:8]}"
        merged.select(*key, *[F.col(f"w.{c}").alias(c) for c in columns[2:]], bucket.alias("bucket")) \
            .repartition("bucket").sortWithinPartitions("bucket", *key).write.partitionBy("bucket").parquet(f"{table_root}/{folder}")
        files = rows.select("source_file").distinct().select(F.lit(version), "source_file", F.lit(None).cast("long"), F.lit(None).cast("string"))
        files.union(spark.createDataFrame([(version, None, n, folder) for n in touched], UPSERT_RECORD)).toDF(*record.columns) \
            .coalesce(1).write.mode("append").parquet(record_path)
        buckets |= dict.fromkeys(touched, folder)
    return stored(sorted(buckets)) if buckets else rows


def keyed_upsert_daily(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Maintain the (session, item) table by upserting each daily file's
    extract rows in file order; merged files are skipped on rerun."""
    table_root = target or new_work_dir(spark, "session_item")
    extract = build_event_extract(read_play_log(spark, root), keep_arrival=True)
    out = upsert_files(spark, table_root, extract)
    return out.select("session_id", "session_item_number", "artist_name", "song_title", "song_length")


# ---------------------------------------------------------------- late catalogue files

def backfill_fact(spark: SparkSession, table_root: str, log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Match all plays to the song files not processed yet, add the pairs found
    to the hash-keyed fact under ``table_root``, and return them.

    Rows stored before never change.  Each call stores its rows in a folder of
    its own and then records the song files with that folder, so a call that
    broke off leaves nothing that counts, and the same files add nothing twice.
    """
    done_path = f"{table_root}/processed_files"
    new = song_files
    if path_exists(spark, done_path):
        new = song_files.join(spark.read.parquet(done_path).select("path"), "path", "left_anti")
    folder = f"added-{uuid.uuid4().hex[:12]}"
    star.build_songplays_keyed(log, new).write.parquet(f"{table_root}/{folder}")
    new.select("path", F.lit(folder).alias("folder")).write.mode("append").parquet(done_path)
    return spark.read.parquet(f"{table_root}/{folder}")


def read_backfilled_fact(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored fact: the rows of every finished call of :func:`backfill_fact`."""
    folders = spark.read.parquet(f"{table_root}/processed_files").select("folder").distinct().collect()  # one per call
    return spark.read.parquet(*[f"{table_root}/{r.folder}" for r in folders])


# ---------------------------------------------------------------- loads defined by SQL text

@dataclass(frozen=True)
class TableLoad:
    """One target table of a SQL-defined load: the SELECT text that gives its
    rows, and whether they are added (``insert``) or replace the table (``overwrite``)."""

    table: str
    select: str
    mode: str


def run_sql_loads(spark: SparkSession, namespace: str, loads: list[TableLoad]) -> DataFrame:
    """Run the loads in order; rows written and rows stored per table.

    The texts see the namespace's tables by their bare names, as earlier loads
    of the run left them.  An unknown mode is refused before any table changes.
    """
    for load in loads:
        if load.mode not in LOAD_MODES:
            raise ValueError(f"unknown load mode {load.mode!r} for {load.table}; expected one of {LOAD_MODES}")
    before = spark.catalog.currentDatabase()
    report = []
    try:
        spark.catalog.setCurrentDatabase(namespace)
        for load in loads:
            table = f"{namespace}.{load.table}"
            rows = conform(spark.sql(load.select), spark.table(table).schema)
            if load.mode == "insert":
                written = insert_counted(spark, table, rows)
            else:
                # Stored first: the text may read the table that it replaces.
                rows = materialize(rows)
                dimension_load(spark, table, rows, load.mode)
                written = rows.count()
            report.append((load.table, written, spark.table(table).count()))
    finally:
        spark.catalog.setCurrentDatabase(before)
    return spark.createDataFrame(report, "table_name string, rows_written bigint, stored_rows bigint")


# Start second of an event as a UTC time without zone.
_UTC = "TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST({} AS DECIMAL(18, 6)))"

# The star schema over the staging tables.
STAR_LOADS = [
    TableLoad("songplays", f"""
        SELECT md5(concat(s.song_id, date_format({_UTC.format('e.ts DIV 1000')}, 'yyyy-MM-dd HH:mm:ss'),
                          coalesce(CAST(e.userid AS STRING), '-NOUSER-'))),
               timestamp_seconds(e.ts DIV 1000), coalesce(e.userid, -9999), e.level, s.song_id, s.artist_id,
               e.sessionid, e.location, e.useragent
        FROM staging_events e
        JOIN staging_songs s ON e.song = s.title AND e.artist = s.artist_name
          AND try_cast(e.length AS BIGINT) = try_cast(s.duration AS BIGINT)
        WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND s.song_id IS NOT NULL""", "insert"),
    TableLoad("users", """
        SELECT DISTINCT userid, firstname, lastname, gender, level FROM staging_events e
        WHERE page = 'NextSong' AND userid IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = e.userid)""", "insert"),
    TableLoad("songs", """
        SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs
        WHERE song_id IS NOT NULL""", "overwrite"),
    TableLoad("artists", """
        SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
        FROM staging_songs WHERE artist_id IS NOT NULL""", "overwrite"),
    TableLoad("time", f"""
        WITH t AS (SELECT start_time, {_UTC.format('unix_seconds(start_time)')} AS utc FROM songplays)
        SELECT start_time, hour(utc), day(utc), weekofyear(utc), month(utc), year(utc), dayofweek(utc) - 1
        FROM t""", "overwrite"),
]


def scheduled_sql_run(spark: SparkSession, namespace: str, log: DataFrame, song_files: DataFrame,
                      loads: list[TableLoad] = STAR_LOADS) -> DataFrame:
    """One scheduled run into lasting tables: stage this run's log rows and the
    whole catalogue, then run the loads; missing tables are created first."""
    create_namespace(spark, namespace, f"{shared_root(spark)}/{namespace}.db")
    ensure_tables(spark, namespace, SCHEDULED_TABLES)
    stage_events(spark, f"{namespace}.staging_events", log)
    stage_songs(spark, f"{namespace}.staging_songs", song_files)
    return run_sql_loads(spark, namespace, loads)
