"""Star schema over the activity log and song catalogue: facts and dimensions.

Three fact variants exist because the warehouse, lake and scheduled loads
match plays to songs differently:

* ``songplays_keyed``   title + artist + whole-second duration, MD5 key (flagship)
* ``songplays_by_title`` title alone, distinct rows, consecutive surrogate id
* ``songplays_by_title_artist`` title + artist, with year and month columns

Dimensions (users, songs, artists, time) are distinct attribute sets.  All
joins are equi-joins on text keys; Spark shuffles both sides on the key and
adaptive execution splits partitions of very popular songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.keys import NO_USER_ID, has_user, songplay_hash, user_id_int, whole_seconds
from playlake.functions.timefuncs import (calendar_parts, epoch_ms_to_seconds_text, epoch_ms_to_timestamp,
                                          epoch_ms_to_timestamp_ms, epoch_seconds, utc_hour)
from playlake.operators.ids import consecutive_ids, surrogate_id
from playlake.sources.catalogue import parse_song_bodies
from playlake.sources.tables import read_play_log, read_song_files

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]


# ---------------------------------------------------------------- inputs

def catalogue_records(song_files: DataFrame) -> DataFrame:
    """Typed catalogue records from raw song files, or the records themselves
    when they are already parsed."""
    return parse_song_bodies(song_files) if "body" in song_files.columns else song_files


def plays(log: DataFrame) -> DataFrame:
    """Log rows that are song plays."""
    return log.filter(F.col("page") == "NextSong")


def plays_with_user(log: DataFrame) -> DataFrame:
    """Song plays by a logged-in listener."""
    return plays(log).filter(has_user("userId"))


# ---------------------------------------------------------------- facts

def build_songplays_keyed(log: DataFrame, song_files: DataFrame, *play_columns: str,
                          song_columns: tuple[str, ...] = ()) -> DataFrame:
    """Plays matched on title, artist and whole-second duration, MD5-keyed;
    ``play_columns`` of the log and ``song_columns`` of the catalogue are added
    to the fact's own.

    One row per matching (play, catalogue record) pair; repeated plays repeat.
    A play without a listener gets user id -9999 and ``-NOUSER-`` in its key.
    """
    p = plays(log).filter(F.col("ts").isNotNull()).select(
        "song", "artist", F.col("length"), "ts", "userId", "level", "sessionId", "location", "userAgent",
        whole_seconds("length").alias("_len_s"), *[F.col(c).alias(f"_play_{c}") for c in play_columns])
    c = catalogue_records(song_files).filter(F.col("song_id").isNotNull()).select(
        "title", "artist_name", "song_id", "artist_id", whole_seconds("duration").alias("_dur_s"), *song_columns)
    j = p.join(c, (p["song"] == c["title"]) & (p["artist"] == c["artist_name"])
               & (p["_len_s"] == c["_dur_s"]), "inner")
    return j.select(
        songplay_hash(F.col("song_id"), F.col("ts"), F.col("userId")).alias("songplay_id"),
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.coalesce(user_id_int("userId"), F.lit(NO_USER_ID)).cast("int").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), *[F.col(f"_play_{c}").alias(c) for c in play_columns], *song_columns)


def songplays_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Flagship fact: plays matched on title, artist and whole-second duration,
    keyed by an MD5 hash, with -9999 for plays without a listener."""
    return build_songplays_keyed(read_play_log(spark, root), read_song_files(spark, root))


def pair_by_title(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Plays (``song`` and any other columns) paired with every catalogue record
    of that title; each distinct row without the title comes once.

    Repeats are removed before the join, where a play is still one row however
    many records share its title.  Only ids that stand under several titles can
    then give a row twice, so only their pairs are compared again.
    """
    c = records.filter(F.col("title").isNotNull()).select("title", "song_id", "artist_id").distinct()
    # Records without a song id are taken as such ids without counting them.
    same_ids = Window.partitionBy("song_id", "artist_id", F.when(F.col("song_id").isNull(), F.col("title")))
    c = c.withColumn("_several", F.col("song_id").isNull() | (F.count(F.lit(1)).over(same_ids) > 1))
    p = plays.distinct()

    def pairs(of: DataFrame) -> DataFrame:
        return p.join(of, p["song"] == of["title"], "inner").drop("song", "title", "_several")

    return pairs(c.filter(~F.col("_several"))).unionByName(pairs(c.filter("_several")).distinct())


def title_matched_plays(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Distinct plays paired with every catalogue record of the same title
    (the warehouse fact before its surrogate id)."""
    p = plays(log).select(
        "song", epoch_ms_to_timestamp("ts").alias("start_time"), user_id_int("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    return pair_by_title(p, catalogue_records(song_files)).select(*FACT_COLUMNS[1:])


def number_fact(fact: DataFrame, name: str = "songplay_id", start=1) -> DataFrame:
    """Give each fact row a consecutive, repeatable 64-bit id in time order."""
    order = [F.col(c).asc_nulls_first() for c in
             ["start_time", "session_id", "user_id", "song_id", "artist_id", "level", "location", "user_agent"]]
    return consecutive_ids(fact, name, order, start=start)


def build_songplays_by_title(log: DataFrame, song_files: DataFrame) -> DataFrame:
    return surrogate_id(title_matched_plays(log, song_files), "songplay_id").select(*FACT_COLUMNS)


def songplays_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse fact: distinct plays matched to catalogue songs on title alone,
    each with a unique 64-bit surrogate id."""
    return build_songplays_by_title(read_play_log(spark, root), read_song_files(spark, root))


def build_songplays_by_title_artist(log: DataFrame, song_files: DataFrame) -> DataFrame:
    p = plays_with_user(log).select("song", "artist", "ts", "userId", "level", "sessionId", "userAgent")
    c = catalogue_records(song_files).distinct().select("title", "artist_name", "song_id", "artist_id",
                                                          "artist_location")
    j = p.join(c, (p["song"] == c["title"]) & (p["artist"] == c["artist_name"]), "inner")
    parts = calendar_parts("ts")
    fact = j.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        user_id_int("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        F.col("artist_location").alias("location"),
        F.col("userAgent").alias("user_agent"),
        parts["month"].alias("month"), parts["year"].alias("year"))
    return surrogate_id(fact, "songplay_id").select(*FACT_COLUMNS, "month", "year")


def songplays_by_title_artist(spark: SparkSession, root: str) -> DataFrame:
    """Lake fact: plays by a listener matched on title and artist name, with
    year and month columns for partitioning."""
    return build_songplays_by_title_artist(read_play_log(spark, root), read_song_files(spark, root))


def build_songplays_numbered(keyed: DataFrame) -> DataFrame:
    order_cols = ["start_time", "session_id", "user_id", "song_id", "artist_id", "songplay_id", "level",
                  "location", "user_agent"]
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    numbered = consecutive_ids(keyed, "songplay_seq", order)
    return numbered.select("songplay_seq", *FACT_COLUMNS)


def songplays_numbered(spark: SparkSession, root: str) -> DataFrame:
    """Hash-keyed fact rows numbered 1..n in time order; the numbers are the
    same on every run over the same input."""
    return build_songplays_numbered(songplays_keyed(spark, root))


# ---------------------------------------------------------------- dimensions

def build_dim_users(log: DataFrame) -> DataFrame:
    p = plays(log).select(user_id_int("userId").alias("user_id"),
                          F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                          "gender", "level")
    return p.filter(F.col("user_id").isNotNull()).distinct()


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension: every distinct listener attribute set seen on plays
    (a user seen as free and as paid has two rows)."""
    return build_dim_users(read_play_log(spark, root))


def build_dim_songs(song_files: DataFrame) -> DataFrame:
    c = catalogue_records(song_files).filter(F.col("song_id").isNotNull())
    return c.select(*SONG_COLUMNS).distinct()


def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension: distinct song attribute sets of the catalogue."""
    return build_dim_songs(read_song_files(spark, root))


def build_dim_artists(song_files: DataFrame) -> DataFrame:
    c = catalogue_records(song_files).filter(F.col("artist_id").isNotNull())
    return c.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude")).distinct()


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension: distinct artist attribute sets of the catalogue (an
    artist with differing coordinates or spelling has one row per variant)."""
    return build_dim_artists(read_song_files(spark, root))


def time_rows_from_ms(df: DataFrame, ts_ms_col: str = "ts") -> DataFrame:
    parts = calendar_parts(ts_ms_col)
    return df.select(epoch_ms_to_timestamp(ts_ms_col).alias("start_time"),
                     *[parts[k].alias(k) for k in TIME_COLUMNS[1:]])


def build_dim_time_all_events(log: DataFrame) -> DataFrame:
    seconds = log.filter(F.col("ts").isNotNull()).select((epoch_seconds("ts") * 1000).alias("ts")).distinct()
    return time_rows_from_ms(seconds)


def dim_time_all_events(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension: one row per distinct event second over all log rows."""
    return build_dim_time_all_events(read_play_log(spark, root))


def build_time_from_plays(log: DataFrame) -> DataFrame:
    p = plays_with_user(log)
    parts = calendar_parts("ts")
    return p.select(epoch_ms_to_seconds_text("ts").alias("timestamp"),
                    *[parts[k].alias(k) for k in TIME_COLUMNS[1:]])


def time_from_plays(spark: SparkSession, root: str) -> DataFrame:
    """Lake time table: one row per play by a listener, keyed by the epoch
    second as text; repeated seconds are kept."""
    return build_time_from_plays(read_play_log(spark, root))


def build_time_from_fact(fact: DataFrame) -> DataFrame:
    ms = fact.filter(F.col("start_time").isNotNull()).select(
        (F.unix_seconds("start_time") * 1000).alias("ts"))
    return time_rows_from_ms(ms)


def time_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """Time rows of the hash-keyed fact: one per fact row, duplicates kept."""
    return build_time_from_fact(songplays_keyed(spark, root))


def build_latest_user_level(log: DataFrame) -> DataFrame:
    p = plays_with_user(log).select(
        user_id_int("userId").alias("user_id"),
        F.struct("ts", "source_file", "level", "firstName", "lastName", "gender").alias("k"))
    # max over a struct compares field by field with NULL lowest; it is a
    # partial aggregate, so a listener with very many plays is reduced
    # map-side before the shuffle.
    latest = p.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("k").alias("k"))
    return latest.select("user_id", F.col("k.firstName").alias("first_name"),
                         F.col("k.lastName").alias("last_name"), F.col("k.gender").alias("gender"),
                         F.col("k.level").alias("level"),
                         epoch_ms_to_timestamp_ms(F.col("k.ts")).alias("last_play_time"))


def latest_user_level(spark: SparkSession, root: str) -> DataFrame:
    """One row per user with the attributes of the user's latest play."""
    return build_latest_user_level(read_play_log(spark, root))


def build_plays_by_hour_level(fact: DataFrame) -> DataFrame:
    f = fact.withColumn("hour", utc_hour(F.unix_seconds("start_time") * 1000))
    return f.groupBy("hour", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("session_id").alias("sessions"))


def plays_by_hour_level(spark: SparkSession, root: str) -> DataFrame:
    """Matched plays per UTC hour of day and subscription level."""
    return build_plays_by_hour_level(songplays_keyed(spark, root))


def build_top_songs_monthly(fact: DataFrame, top_n: int = 10, buckets: int = 64) -> DataFrame:
    parts = calendar_parts(F.unix_seconds("start_time") * 1000)
    per_song = fact.select(parts["year"].alias("year"), parts["month"].alias("month"), "song_id", "user_id") \
        .groupBy("year", "month", "song_id").agg(F.count(F.lit(1)).alias("plays"),
                                                  F.countDistinct("user_id").alias("listeners"))
    # Two-step top-n: first within (month, song-hash bucket), then over the
    # few survivors of each month, so no task ranks all songs of a month.
    order = [F.col("plays").desc(), F.col("song_id").asc_nulls_first()]
    bucketed = per_song.withColumn("_b", F.pmod(F.xxhash64("song_id"), F.lit(buckets)))
    local = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("year", "month", "_b").orderBy(*order)))
    survivors = local.filter(F.col("_r") <= top_n).drop("_b", "_r")
    w = Window.partitionBy("year", "month").orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top_n).select("year", "month", "rank", "song_id", "plays", "listeners")


def top_songs_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played catalogue songs of each month (ties to the smaller
    song id), with their listener counts."""
    return build_top_songs_monthly(songplays_keyed(spark, root))


def build_artist_reach(fact: DataFrame) -> DataFrame:
    return fact.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(F.col("user_id") != NO_USER_ID, F.col("user_id"))).alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"))


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: matched plays, listeners, songs heard and the play period."""
    return build_artist_reach(songplays_keyed(spark, root))


def _without_match(groups: DataFrame, song_files: DataFrame) -> DataFrame:
    """Groups of plays by (artist, song, length_seconds) that the catalogue does not match."""
    c = catalogue_records(song_files).filter(F.col("song_id").isNotNull()).select(
        "title", "artist_name", whole_seconds("duration").alias("_dur_s")).distinct()
    return groups.join(c, (groups["song"] == c["title"]) & (groups["artist"] == c["artist_name"])
                       & (groups["length_seconds"] == c["_dur_s"]), "left_anti")


def build_unmatched_plays(log: DataFrame, song_files: DataFrame) -> DataFrame:
    # Whether a play matches depends on the grouping columns alone, so a hit
    # song is one row by the time it meets the catalogue.
    p = plays(log).filter(F.col("ts").isNotNull())
    groups = p.groupBy("artist", "song", whole_seconds("length").alias("length_seconds")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(has_user("userId"), F.col("userId"))).alias("distinct_users"))
    return _without_match(groups, song_files)


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays the flagship fact cannot match to the catalogue, grouped by
    (artist, song, whole seconds) for a backfill of the catalogue."""
    return build_unmatched_plays(read_play_log(spark, root), read_song_files(spark, root))


def build_unmatched_play_repair(log: DataFrame, song_files: DataFrame) -> DataFrame:
    def relaxed(name: str) -> F.Column:
        return F.lower(F.trim(name))

    groups = plays(log).filter(F.col("ts").isNotNull()).groupBy("artist", "song", "length") \
        .agg(F.count(F.lit(1)).alias("plays")).withColumn("length_seconds", whole_seconds("length"))
    left = _without_match(groups, song_files).drop("length_seconds") \
        .withColumns({"_song": relaxed("song"), "_artist": relaxed("artist")})
    c = catalogue_records(song_files).filter(F.col("song_id").isNotNull() & F.col("duration").isNotNull()).select(
        relaxed("title").alias("_title"), relaxed("artist_name").alias("_name"), "song_id", "artist_id", "duration").distinct()
    gap = F.col("duration") - F.col("length")
    best = F.min(F.when(gap.isNotNull(), F.struct(
        F.abs(gap).alias("away"), "song_id", F.col("artist_id").isNull().alias("no_artist"), "artist_id", "duration")))
    return left.join(c, (left["_song"] == c["_title"]) & (left["_artist"] == c["_name"]), "left") \
        .groupBy("artist", "song", "length", "plays").agg(best.alias("best")).select(
            "artist", "song", "length", "plays", "best.song_id", "best.artist_id",
            (F.col("best.duration") - F.col("length")).alias("duration_gap"))


def unmatched_play_repair(spark: SparkSession, root: str) -> DataFrame:
    """For plays without a match, the catalogue song of the same title and
    artist, case and outer spaces aside, that is nearest in length."""
    return build_unmatched_play_repair(read_play_log(spark, root), read_song_files(spark, root))


def build_songs_heard_together(fact: DataFrame, most: int = 10) -> DataFrame:
    heard = fact.select("user_id", "session_id", "song_id").distinct()
    other = heard.withColumnRenamed("song_id", "partner_song_id")
    # Each pair is counted once, then reported for both of its songs.
    pairs = heard.join(other, ["user_id", "session_id"]).filter("song_id < partner_song_id") \
        .groupBy("song_id", "partner_song_id").agg(F.count(F.lit(1)).alias("shared_sessions"))
    both = pairs.select(F.inline(F.array(
        F.struct("song_id", "partner_song_id", "shared_sessions"),
        F.struct(F.col("partner_song_id").alias("song_id"), F.col("song_id").alias("partner_song_id"), "shared_sessions"))))
    order = Window.partitionBy("song_id").orderBy(F.desc("shared_sessions"), "partner_song_id")
    return both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most) \
        .select("song_id", "rank", "partner_song_id", "shared_sessions")


def songs_heard_together(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue song, the ten songs that share most listening sessions with it."""
    return build_songs_heard_together(songplays_keyed(spark, root))
