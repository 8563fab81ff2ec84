import pytest
from pyspark.sql import functions as F

from playlake.plans import check_sql, star

from conftest import assert_same_rows, sf_dir

STAR_JOBS = ["songplays_keyed", "dim_users", "dim_songs", "dim_artists", "dim_time_all_events",
             "time_from_plays", "time_from_fact", "songplays_numbered", "latest_user_level",
             "plays_by_hour_level", "top_songs_monthly", "artist_reach", "unmatched_plays",
             "unmatched_play_repair", "songs_heard_together"]


@pytest.mark.parametrize("name,sql_name", [("songplays_by_title", "title_matched_plays"),
                                           ("songplays_by_title_artist", "title_artist_matched_plays")])
def test_fact_with_open_ids(spark, name, sql_name):
    root = sf_dir("sf0.01")
    df = getattr(star, name)(spark, root).cache()
    assert_same_rows(df, check_sql(sql_name), root, ignore=("songplay_id",))
    assert df.select("songplay_id").distinct().count() == df.count()
    assert df.filter("songplay_id IS NULL").count() == 0


def test_numbered_ids_are_consecutive_and_repeatable(spark):
    root = sf_dir("sf0.01")
    a = star.songplays_numbered(spark, root)
    b = star.songplays_numbered(spark, root)
    ids = [r[0] for r in a.select("songplay_seq").orderBy("songplay_seq").collect()]
    assert ids == list(range(1, len(ids) + 1))
    assert sorted(a.collect()) == sorted(b.collect())


def test_pairs_by_title_repeat_no_row(spark):
    # Songs and plays are made up for the test.
    plays = spark.createDataFrame([("A", 1), ("A", 1), ("B", 1), ("B", 2), ("C", 3), (None, 4)], "song string, play int")
    records = spark.createDataFrame([
        ("A", "S1", "R1"), ("A", "S1", "R1"), ("B", "S1", "R1"), ("A", "S2", "R1"), ("B", None, "R1"), ("A", None, "R1"),
        ("C", None, None), (None, "S1", "R1")], "title string, song_id string, artist_id string")
    pairs = star.pair_by_title(plays, records)
    want = plays.join(records, plays["song"] == records["title"]).select("play", "song_id", "artist_id").distinct()
    assert sorted(map(str, pairs.collect())) == sorted(map(str, want.collect()))


def test_plays_of_a_shared_title_do_not_move_once_per_record(spark):
    """Plays are made distinct before each becomes one row per record of its title."""
    plays = spark.range(100).select(F.lit("Intro").alias("song"), F.col("id").alias("play"))
    records = spark.range(200).select(F.lit("Intro").alias("title"), F.format_string("S%d", "id").alias("song_id"), F.lit("R").alias("artist_id"))
    log = plays.select("song", F.lit("NextSong").alias("page"), F.col("play").alias("ts"), F.lit("1").alias("userId"), F.lit("free").alias("level"),
                       F.col("play").alias("sessionId"), F.lit("Town, XY").alias("location"), F.lit("agent").alias("userAgent"))
    pairs = star.title_matched_plays(log, records)
    assert pairs.count() == 20_000
    pairs.collect()
    moved = []

    def walk(node):
        if node.nodeName() in ("AdaptiveSparkPlan", "ResultQueryStage", "ShuffleQueryStage", "BroadcastQueryStage"):
            return walk(node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node.plan())
        if node.nodeName() == "Exchange":
            moved.append(node.metrics().apply("shuffleRecordsWritten").value())
        for i in range(node.children().size()):
            walk(node.children().apply(i))
    walk(pairs._jdf.queryExecution().executedPlan())
    assert moved and max(moved) <= 200
