import json
from datetime import date, timedelta

from pyspark.sql import functions as F

from playlake.streaming import logstream


def test_plays_wait_for_late_songs(spark, tmp_path):
    """Songs come on the days named; a play waits three days for them."""
    log, songs = tmp_path / "log", tmp_path / "songs"

    def play(day, title):  # made-up log line of a play
        name = f"log_data/2026/03/2026-03-{day:02}-events.json"
        folder = log / "log_data" / "2026" / "03"
        folder.mkdir(parents=True, exist_ok=True)
        ts = (date(2026, 3, day) - date(1970, 1, 1)).days * 86_400_000
        row = {"page": "NextSong", "song": title, "artist": "A", "length": 100.5, "ts": ts, "userId": "7", "sessionId": day}
        with (folder / f"2026-03-{day:02}-events.json").open("a") as out:
            out.write(json.dumps(row | {"source_file": name}) + "\n")

    def song(day, title):
        songs.mkdir(exist_ok=True)
        record = {"song_id": f"SO{title}", "title": title, "artist_name": "A", "duration": 100.9, "arrived": f"2026-03-{day:02}T00:00:00Z"}
        (songs / f"{day}-{title}.json").write_text(json.dumps(record))

    def resume():
        return logstream.run_late_song_stream(
            spark, logstream.read_log_stream(spark, str(log)), logstream.read_song_stream(spark, str(songs)),
            str(tmp_path / "fact"), str(tmp_path / "checkpoint"), wait=timedelta(days=3))

    policy = spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy")
    song(1, "early")
    for day in range(1, 6):
        play(day, "early")
        play(day, "late")
    resume()
    song(6, "late")
    resume()
    resume()  # nothing new: nothing twice
    play(9, "late")
    play(9, "early")
    query = resume()
    got = sorted((r.song_id, r.session_id) for r in spark.read.parquet(str(tmp_path / "fact")).collect())
    assert got == sorted([("SOearly", d) for d in (1, 2, 3, 4, 5, 9)] + [("SOlate", d) for d in (3, 4, 5, 9)])
    # Both songs and the plays of the 9th are kept, and those of the 5th, which a song of the 8th could still match.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 6
    assert spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy") == policy


def test_dedup_compares_only_events_as_old_as_stored_ones(spark, tmp_path):
    # Events are made up for the test.
    def batch(*rows):
        return spark.createDataFrame(rows, "ts long, source_file string").select(*[
            F.col(f.name) if f.name in ("ts", "source_file") else F.lit("x" if f.dataType.simpleString() == "string" else 0).cast(f.dataType).alias(f.name)
            for f in logstream.LOG_SCHEMA.fields])
    day, name = 1_772_323_200_000, "log_data/2026/03/2026-03-0{}-events.json".format
    sink = str(tmp_path / "out")
    logstream.dedup_batch(spark, batch((day, name(1)), (day + 5, name(1))), 0, sink, logstream.MIN_DELAY)
    logstream.dedup_batch(spark, batch((day + 5, name(2)), (day + 3, name(2)), (day + 9, name(2)), (day + 9, name(3))), 1, sink, logstream.MIN_DELAY)
    got = logstream.read_dedup_output(spark, sink).select("ts", "source_file").collect()
    assert sorted(map(tuple, got)) == [(day, name(1)), (day + 3, name(2)), (day + 5, name(1)), (day + 9, name(2))]
    assert all(".zstd." in f for f in spark.read.parquet(sink).inputFiles())
