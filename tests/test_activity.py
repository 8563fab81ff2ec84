import pytest
from pyspark.sql import functions as F

from playlake.plans import activity, check_sql

from conftest import assert_same_rows, duckdb_rows, sf_dir

ACTIVITY_JOBS = ["listener_retention_weekly", "daily_active_users", "session_stats", "page_status_summary", "log_union_daily", "level_changes_daily",
                 "session_segments", "level_change_listening",
                 "log_daily_slice", "duplicate_rows_report", "user_level_history"]


@pytest.mark.parametrize("name", ACTIVITY_JOBS)
def test_activity_job_matches_sql(spark, name):
    root = sf_dir("sf0.01")
    assert_same_rows(getattr(activity, name)(spark, root), check_sql(name), root)


def test_user_level_history_small_buckets(spark):
    # one-minute buckets force runs to be stitched across many buckets
    root = sf_dir("sf0.01")
    log = spark.read.parquet(f"{root}/play_log.parquet")
    df = activity.build_user_level_history(log, bucket_ms=60_000)
    assert_same_rows(df, check_sql("user_level_history"), root)


def test_approx_daily_listeners_within_five_percent(spark):
    root = sf_dir("sf0.01")
    got = {r["day"]: r for r in activity.approx_daily_listeners(spark, root).collect()}
    _, exact = duckdb_rows(
        "SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(*), "
        "count(DISTINCT CASE WHEN userId <> '' THEN userId END), "
        "count(*) FILTER (WHERE level = 'paid') / count(*) FROM play_log WHERE page = 'NextSong' GROUP BY 1", root)
    assert len(got) == len(exact)
    for day, plays, users, share in exact:
        r = got[day]
        assert r["plays"] == plays
        assert abs(r["listeners"] - users) <= 0.05 * users
        assert abs(r["paid_share"] - share) < 1e-12


def test_approx_quantiles_rank_error(spark):
    root = sf_dir("sf0.01")
    got = activity.approx_play_length_quantiles(spark, root).collect()
    log = spark.read.parquet(f"{root}/play_log.parquet").filter("page = 'NextSong' AND length IS NOT NULL")
    for r in got:
        vals = sorted(x[0] for x in log.filter(F.col("level").eqNullSafe(r["level"])).select("length").collect())
        n = len(vals)
        assert r["plays"] == n
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{col} is not a value of the group"
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_session_segments_small_buckets(spark):
    # one-minute buckets make gaps cross bucket edges
    root = sf_dir("sf0.01")
    log = spark.read.parquet(f"{root}/play_log.parquet")
    assert_same_rows(activity.build_session_segments(log, bucket_ms=60_000), check_sql("session_segments"), root)


def test_level_history_counts_copies_once_and_moves_no_whole_rows(spark):
    """The plays are made up for the test: one, a copy of it, and others that differ in one column each."""
    schema = "artist string, auth string, firstName string, gender string, itemInSession long, lastName string, length double, level string, " \
             "location string, method string, page string, registration double, sessionId long, song string, status long, ts long, " \
             "userAgent string, userId string, source_file string"
    play = dict(artist="a", itemInSession=1, length=0.0, level="free", page="NextSong", sessionId=1, song="s", ts=1_000, userId="7", source_file="f")
    rows = [play, play, play | {"length": -0.0}, play | {"artist": None}, play | {"artist": ""}, play | {"source_file": "g"}, play | {"length": 0.5}]
    log = spark.createDataFrame([tuple(r.get(c.split()[0]) for c in schema.split(", ")) for r in rows], schema)
    history = activity.build_user_level_history(log)
    assert [(r.user_id, r.level, r.plays) for r in history.collect()] == [(7, "free", 5)]
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("userAgent" in line for line in grouped)
