# The log and catalogue rows here are made up for the test.
import json

from pyspark.sql import functions as F

from playlake.plans import star


def _log_and_catalogue(spark, n=30_000, songs=300):
    rows = []
    for i in range(n):
        s = 0 if i % 3 == 0 else 1 + i % (songs - 1)   # song 0 holds a third of all plays
        rows.append((f"Artist {s}", f"Song {s}", 200.0 + s, 1_772_000_000_000 + i * 1000, str(i % 97),
                     "paid", i // 50, "Town, XY", "agent", "NextSong", f"log_data/2026/03/2026-03-01-events.json"))
    log = spark.createDataFrame(rows, "artist string, song string, length double, ts long, userId string, "
                                      "level string, sessionId long, location string, userAgent string, "
                                      "page string, source_file string")
    bodies = [(f"song_data/{s}.json", json.dumps({"song_id": f"SO{s}", "artist_id": f"AR{s}",
                                                  "artist_name": f"Artist {s}", "title": f"Song {s}",
                                                  "duration": 200.0 + s + 0.5, "year": 2000}))
              for s in range(songs)]
    return log, spark.createDataFrame(bodies, "path string, body string")


def test_hot_song_partition_is_split(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        log, cat = _log_and_catalogue(spark)
        fact = star.build_songplays_keyed(log, cat)
        got = {r["song_id"]: r["n"] for r in fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        want = {}
        for r in log.select("song").collect():
            sid = "SO" + r["song"].split()[1]
            want[sid] = want.get(sid, 0) + 1
        assert got == want
        fact.collect()
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
