"""The scheduled star load for one run date, from raw JSON files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.quality import failed_checks, run_query_checks
from playlake.plans import star
from playlake.plans.activity import DAILY_LOG_TEMPLATE, render_daily_path
from playlake.plans.loads import SCHEDULED_TABLES, stage_reload, staged_log
from playlake.session import holds_files, shared_root
from playlake.sinks.tables import create_namespace, ensure_tables, insert_counted, rows_with_new_keys

KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}
# Checks of every run: query text, table that takes the place of {}, expected value.
RUN_CHECKS = [
    *[("SELECT count(*) FROM (SELECT 1 FROM {} LIMIT 1)", t, 1) for t in ("staging_songs", "staging_events", "songplays")],
    ("SELECT max(n) FROM (SELECT count(songplay_id) AS n FROM {} GROUP BY songplay_id)", "songplays", 1),
]


def run_dated_star_load(spark: SparkSession, namespace: str, run_date: date, log_root: str, songs: str,
                        template: str = DAILY_LOG_TEMPLATE, checks: list[tuple[str, str, int]] = RUN_CHECKS) -> DataFrame:
    """Stage the log file of ``run_date`` and all song files, add what the star
    tables of ``namespace`` lack, and check them; one row about the run.

    ``template`` gives the file's path below ``log_root``.  If it or the song
    folder holds no file, no table is touched.  The run's ``status`` is
    ``failed`` if a check fails.  Running a date again adds nothing.
    """
    path = f"{log_root}/{render_daily_path(run_date, template)}"
    for needed in (path, songs):
        if not holds_files(spark, needed):
            raise FileNotFoundError(f"no files for {run_date} at {needed}")
    create_namespace(spark, namespace, f"{shared_root(spark)}/{namespace}.db")
    ensure_tables(spark, namespace, SCHEDULED_TABLES)
    table = lambda name: f"{namespace}.{name}"
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda job: stage_reload(spark, table(job[0]), job[1], "json", job[2]),
                      [("staging_events", path, "events"), ("staging_songs", songs, "songs")]))
        log, catalogue = staged_log(spark.table(table("staging_events"))), spark.table(table("staging_songs"))
        fact = star.build_songplays_keyed(log, catalogue)
        rows = {"songplays": fact, "users": star.build_dim_users(log), "songs": star.build_dim_songs(catalogue),
                "artists": star.build_dim_artists(catalogue), "time": star.build_time_from_fact(fact).distinct()}
        new = {name: rows_with_new_keys(rows[name], spark.table(table(name)), [key]) for name, key in KEYS.items()}
        added = dict(zip(new, pool.map(lambda name: insert_counted(spark, table(name), new[name]), new)))
    failed = failed_checks(run_query_checks(spark, namespace, *zip(*checks))) if checks else 0
    report = (run_date, spark.table(table("staging_events")).count(), added["songplays"], added["users"], failed,
              "failed" if failed else "passed")
    return spark.createDataFrame([report], "run_date date, staged_events bigint, songplays_added bigint, users_added bigint, "
                                           "failed_checks int, status string")
