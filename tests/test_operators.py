# All rows built in these tests are made up for the tests.

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from playlake.functions import keys, timefuncs
from playlake.operators.ids import consecutive_ids
from playlake.operators.quantiles import exact_quantiles


def test_time_functions_are_utc(spark):
    ts = [1772344496388, 1772344496000, None]
    df = spark.createDataFrame([(t,) for t in ts], "ts long")
    row = df.select(timefuncs.epoch_ms_to_datetime_text("ts").alias("t"),
                    timefuncs.epoch_ms_to_seconds_text("ts").alias("s"),
                    *[v.alias(k) for k, v in timefuncs.calendar_parts("ts").items()]).collect()
    dt = datetime.fromtimestamp(1772344496.388, tz=timezone.utc)
    assert row[0]["t"] == dt.strftime("%Y-%m-%d %H:%M:%S.%f")
    assert row[1]["t"] == dt.strftime("%Y-%m-%d %H:%M:%S")
    assert row[2]["t"] is None and row[2]["s"] is None
    assert row[0]["s"] == "1772344496"
    assert (row[0]["hour"], row[0]["day"], row[0]["month"], row[0]["year"]) == (dt.hour, dt.day, dt.month, dt.year)
    assert row[0]["week"] == dt.isocalendar()[1]
    assert row[0]["weekday"] == (dt.weekday() + 1) % 7


def test_hash_key_and_sentinels(spark):
    import hashlib
    df = spark.createDataFrame([("SO1", 1772344496388, "7"), ("SO1", 1772344496388, ""), (None, 1, "7")],
                               "song_id string, ts long, userId string")
    got = [r[0] for r in df.select(keys.songplay_hash("song_id", "ts", "userId")).collect()]
    text = datetime.fromtimestamp(1772344496, tz=timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    assert got[0] == hashlib.md5(f"SO1{text}7".encode()).hexdigest()
    assert got[1] == hashlib.md5(f"SO1{text}-NOUSER-".encode()).hexdigest()
    assert got[2] is None
    ids = [r[0] for r in df.select(keys.user_id_int("userId")).collect()]
    assert ids == [7, None, 7]
    dec = df.select(keys.whole_number_decimal(F.lit(2.7)).alias("t"),
                    keys.whole_number_decimal(F.lit(2.5), "half_up").alias("h")).first()
    assert (int(dec["t"]), int(dec["h"])) == (2, 3)


def test_consecutive_ids_match_a_sorted_numbering(spark):
    rows = [(i % 7, f"v{i % 5}", i) for i in range(500)] + [(None, None, 1000)]
    df = spark.createDataFrame(rows, "b int, v string, x int")
    out = consecutive_ids(df, "id", [F.col("b").asc_nulls_first(), F.col("v"), F.col("x")])
    got = [(r["b"], r["v"], r["x"]) for r in out.orderBy("id").collect()]
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2]))
    assert got == want
    assert [r[0] for r in out.select("id").orderBy("id").collect()] == list(range(1, len(rows) + 1))


def test_exact_quantiles_match_interpolation(spark):
    import numpy as np
    data = [("a", float(x)) for x in [5, 1, 9, 3, 7, 7]] + [("b", 2.0), ("b", float("nan")), ("b", None)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    a = np.array([5, 1, 9, 3, 7, 7], dtype=float)
    assert got["a"] == pytest.approx(tuple(np.quantile(a, [0.25, 0.5, 0.75])))
    assert got["b"] == (2.0, 2.0, 2.0)


def test_casts_flags_and_lossy_timestamps(spark):
    df = spark.createDataFrame([("12", "x", "1.5"), (" ", "7", None)], "a string, b string, c string")
    assert [tuple(r) for r in keys.cast_columns(df, {"a": "int", "b": "int", "c": "double"}).collect()] == [(12, None, 1.5), (None, 7, None)]
    flags = df.select(keys.case_flag(F.col("b") == "x"), keys.fill_default("c", "none")).collect()
    assert [tuple(r) for r in flags] == [(1, "1.5"), (0, "none")]
    t = spark.sql("SELECT TIMESTAMP'2026-03-02 10:11:12.5' AS t").select(
        timefuncs.format_parse_timestamp("t", "yyyy-MM-dd HH").cast("string")).first()[0]
    assert t == "2026-03-02 10:00:00"
