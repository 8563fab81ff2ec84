"""Quality checks and audits of the star schema built by the scheduled load
(hash-keyed fact, distinct dimensions, time rows of the fact).

The star tables are computed once per job and stored in the shared folder, so the checks read stored rows instead of re-running the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.quality import (enforce, missing_references, null_counts, observed_max_key_count,
                                        observed_not_empty, passed, stack, store_report)
from playlake.plans import star
from playlake.session import new_work_dir
from playlake.sources.tables import read_play_log, read_song_files

UNIQUE_KEYS = [("songplays", "songplay_id"), ("users", "user_id"), ("songs", "song_id"),
               ("artists", "artist_id"), ("time", "start_time")]
REQUIRED = [("songplays", ["songplay_id", "start_time", "user_id"]), ("users", ["user_id"]),
            ("songs", ["song_id"]), ("artists", ["artist_id"]),
            ("time", ["start_time", "hour", "day", "week", "month", "year", "weekday"])]
REFERENCES = [("user_id", "users", "user_id"), ("song_id", "songs", "song_id"),
              ("artist_id", "artists", "artist_id"), ("start_time", "time", "start_time")]


class StarTables:
    """The loaded star tables of one job; each is built on first use and
    stored, so checks sharing a table read it once."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = read_play_log(spark, root)
        self.song_files = read_song_files(spark, root)
        self._tables: dict[str, DataFrame] = {}

    def _build(self, name: str) -> DataFrame:
        if name == "staging_events":
            return self.log
        if name == "staging_songs":
            return self.song_files
        if name == "songplays":
            return materialize(star.build_songplays_keyed(self.log, self.song_files))
        if name == "users":
            return materialize(star.build_dim_users(self.log))
        if name == "songs":
            return materialize(star.build_dim_songs(self.song_files))
        if name == "artists":
            return materialize(star.build_dim_artists(self.song_files))
        if name == "time":
            return materialize(star.build_time_from_fact(self.songplays))
        raise KeyError(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    @property
    def songplays(self) -> DataFrame:
        return self.table("songplays")


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` as a packed table in the shared folder and read it from there."""
    path = f"{new_work_dir(df.sparkSession, 'stored')}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_star(spark: SparkSession, root: str) -> StarTables:
    return StarTables(spark, root)


def build_check_not_empty(t: StarTables) -> DataFrame:
    parts = [observed_not_empty(t.table(n)).select(F.lit(n).alias("table_name"), "observed")
             for n in ["staging_events", "staging_songs", "songplays"]]
    return stack(parts).select("table_name", F.col("observed").cast("int").alias("observed"),
                               F.lit(1).alias("expected"), passed(F.col("observed"), F.lit(1)).alias("passed"))


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Staged inputs and the loaded fact each hold at least one row."""
    return build_check_not_empty(load_star(spark, root))


def build_check_unique_keys(t: StarTables) -> DataFrame:
    parts = [observed_max_key_count(t.table(n), k).select(F.lit(n).alias("table_name"),
                                                         F.lit(k).alias("key_column"), "observed")
             for n, k in UNIQUE_KEYS]
    return stack(parts).withColumn("passed", passed(F.col("observed"), F.lit(1)))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per star table, the largest number of rows sharing one key value."""
    return build_check_unique_keys(load_star(spark, root))


def build_check_not_null(t: StarTables) -> DataFrame:
    parts = [null_counts(t.table(n), cols).select(F.lit(n).alias("table_name"), "column_name", "null_count")
             for n, cols in REQUIRED]
    return stack(parts).withColumn("passed", F.col("null_count") == 0)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the columns the star schema declares required."""
    return build_check_not_null(load_star(spark, root))


def build_check_foreign_keys(t: StarTables) -> DataFrame:
    parts = [missing_references(t.songplays, fc, t.table(dim), dc)
             .select(F.lit(fc).alias("fact_column"), F.lit(dim).alias("dimension"), "missing_rows", "missing_keys")
             for fc, dim, dc in REFERENCES]
    return stack(parts)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys that their dimension does not hold (rows and distinct keys)."""
    return build_check_foreign_keys(load_star(spark, root))


def build_quality_report(t: StarTables) -> DataFrame:
    ne = build_check_not_empty(t).select(
        F.lit("not_empty").alias("check_name"), "table_name", F.lit(None).cast("string").alias("column_name"),
        F.col("observed").cast("long").alias("observed"), F.lit(1).cast("long").alias("expected"))
    uk = build_check_unique_keys(t).select(
        F.lit("unique_key").alias("check_name"), "table_name", F.col("key_column").alias("column_name"),
        "observed", F.lit(1).cast("long").alias("expected"))
    nn = build_check_not_null(t).select(
        F.lit("not_null").alias("check_name"), "table_name", "column_name",
        F.col("null_count").alias("observed"), F.lit(0).cast("long").alias("expected"))
    fk = build_check_foreign_keys(t).select(
        F.lit("foreign_key").alias("check_name"), F.lit("songplays").alias("table_name"),
        F.col("fact_column").alias("column_name"), F.col("missing_rows").alias("observed"),
        F.lit(0).cast("long").alias("expected"))
    return stack([ne, uk, nn, fk]).withColumn("passed", passed(F.col("observed"), F.col("expected")))


def run_quality_gate(spark: SparkSession, root: str, report_path: str,
                     raise_on_failure: bool = True) -> DataFrame:
    """Run every check, write the report and the run's status to ``report_path``, then fail the run
    (``QualityGateFailed``) when any check failed.  Returns the stored report."""
    report = store_report(build_quality_report(load_star(spark, root)), report_path)
    return enforce(report) if raise_on_failure else report


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The full check report of a loaded star schema, written to the shared
    folder and returned; ``run_quality_gate`` raises when a check fails."""
    path = f"{new_work_dir(spark, 'quality_gate')}/report"
    return run_quality_gate(spark, root, path, raise_on_failure=False)


def build_dimension_key_conflicts(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    parts = []
    for name, (dim, key) in dims.items():
        others = [c for c in dim.columns if c != key]
        agg = dim.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.countDistinct(F.struct(c)).alias(f"__d_{c}") for c in others])
        differing = F.filter(F.array(*[F.when(F.col(f"__d_{c}") > 1, F.lit(c)) for c in others]),
                             lambda x: x.isNotNull())
        parts.append(agg.filter(F.col("n_rows") > 1).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "n_rows",
            differing.alias("differing_columns")))
    return stack(parts)


def dimension_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys carrying more than one attribute set, with the columns
    that differ (users seen as free and paid, artists with variants)."""
    log = read_play_log(spark, root)
    songs = read_song_files(spark, root)
    return build_dimension_key_conflicts({
        "users": (star.build_dim_users(log), "user_id"),
        "songs": (star.build_dim_songs(songs), "song_id"),
        "artists": (star.build_dim_artists(songs), "artist_id")})


def build_songplay_id_collisions(fact: DataFrame) -> DataFrame:
    return fact.groupBy("songplay_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("session_id").alias("n_sessions"),
        (F.countDistinct(F.struct(*fact.columns)) == 1).alias("identical")) \
        .filter(F.col("n_rows") > 1)


def songplay_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Fact ids shared by several rows (the hash omits the session)."""
    return build_songplay_id_collisions(star.songplays_keyed(spark, root))
