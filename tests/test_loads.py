import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from playlake.plans import loads, star
from playlake.sinks.tables import dimension_load, ensure_tables, rows_with_new_keys

from conftest import sf_dir

JOBS = ["stage_events_reload", "stage_songs_reload", "fact_append_twice", "dimension_load_modes",
        "warehouse_star_load", "checked_star_load", "lake_star_build", "partitioned_songs_write",
        "song_json_infer_scan", "keyed_upsert_daily"]


def test_staging_reload_twice_keeps_one_copy(spark):
    root = sf_dir("sf0.001")
    ns = loads.new_namespace(spark, "t")
    ensure_tables(spark, ns, {"staging_events": loads.STAGING_EVENTS})
    for _ in range(2):
        loads.stage_reload(spark, f"{ns}.staging_events", f"{root}/play_log.parquet", "parquet", "events")
    assert spark.table(f"{ns}.staging_events").count() == spark.read.parquet(f"{root}/play_log.parquet").count()


def test_unknown_format_and_mode_rejected_before_writing(spark):
    root = sf_dir("sf0.001")
    ns = loads.new_namespace(spark, "t")
    ensure_tables(spark, ns, {"staging_events": loads.STAGING_EVENTS, "users": loads.USERS})
    loads.stage_reload(spark, f"{ns}.staging_events", f"{root}/play_log.parquet", "parquet", "events")
    before = spark.table(f"{ns}.staging_events").count()
    with pytest.raises(ValueError):
        loads.stage_reload(spark, f"{ns}.staging_events", f"{root}/play_log.parquet", "xml", "events")
    assert spark.table(f"{ns}.staging_events").count() == before
    with pytest.raises(ValueError):
        dimension_load(spark, f"{ns}.users", star.dim_users(spark, root), "merge")
    assert spark.table(f"{ns}.users").count() == 0


def staged(spark, path, fmt, kind, **options):
    schema = {"events": loads.STAGING_EVENTS, "songs": loads.STAGING_SONGS}[kind]
    ns = loads.new_namespace(spark, "t")
    ensure_tables(spark, ns, {"t": schema})
    for _ in range(2):
        loads.stage_reload(spark, f"{ns}.t", str(path), fmt, kind, **options)
    return [tuple(r) for r in spark.table(f"{ns}.t").collect()]


def test_staging_formats(spark, tmp_path):
    # Made-up rows with separators, quotes, line breaks and empty fields.
    event = {"artist": 'A; "b"', "auth": "Logged In", "firstName": " X ", "itemInSession": 3, "length": 201.25, "level": "free",
             "location": "Town, XY", "page": "NextSong", "registration": 1540000000796.0, "sessionId": 9, "song": "one\ntwo",
             "status": 200, "ts": 1772000000123, "userId": "7"}
    want = ('A; "b"', "Logged In", " X ", None, 3, None, 201.25, "free", "Town, XY", None, "NextSong", 1540000000796, 9,
            "one\ntwo", 200, 1772000000123, None, 7)
    (tmp_path / "e.json").write_text(json.dumps(event) + "\n")
    assert staged(spark, tmp_path / "e.json", "json", "events") == [want]
    assert staged(spark, tmp_path / "e.json", "json_paths", "events") == [want]
    fields = ["" if v is None else str(v) if not isinstance(v, str) else '"' + v.replace('"', '""') + '"' for v in want]
    (tmp_path / "e.csv").write_text("any;header\n" + ";".join(fields) + "\n")
    assert staged(spark, tmp_path / "e.csv", "delimited", "events", sep=";") == [want]
    song = {"num_songs": 1, "artist_id": "AR", "artist_name": "N", "artist_latitude": None, "artist_longitude": 1.5,
            "artist_location": "", "song_id": "SO", "title": "T, t", "duration": 10.5, "year": 0}
    want = (1, "AR", "N", None, 1.5, None, "SO", "T, t", 10.5, 0)
    (tmp_path / "s.json").write_text(json.dumps(song, indent=1))
    assert staged(spark, tmp_path / "s.json", "json", "songs") == [want]
    (tmp_path / "s.csv").write_text('1,AR,N,,1.5,"",SO,"T, t",10.5,0\n')
    assert staged(spark, tmp_path / "s.csv", "delimited", "songs", header_lines=0) == [want]


def test_staging_from_nested_folders(spark, tmp_path):
    # Made-up events and songs, three folders deep.
    for day, user in (("01", {"id": "7", "names": ["A", None]}), ("02", {"names": []}), ("03", None)):
        folder = tmp_path / "log" / "2026" / day
        folder.mkdir(parents=True)
        event = {"ts": 1772000000000 + int(day), "page": "Home", "Page": "other", "user": user, "tags": [{"n": 2.9}, {"n": "x"}]}
        (folder / "events.json").write_text(json.dumps(event) + "\n" + ("no json\n" if day == "03" else ""))
    paths = ["$.none"] * len(loads.STAGING_EVENTS.fields)
    for column, path in {"page": "$.page", "ts": "$.ts", "userid": "$.user.id", "firstname": "$.user.names[0]", "status": "$.tags[0].n",
                         "lastname": "$.user.names[1]", "iteminsession": "$.tags[1].n"}.items():
        paths[loads.STAGING_EVENTS.names.index(column)] = path
    ns = loads.new_namespace(spark, "t")
    ensure_tables(spark, ns, {"events": loads.STAGING_EVENTS, "songs": loads.STAGING_SONGS})
    rows = loads.stage_json_paths(spark, f"{ns}.events", str(tmp_path / "log"), paths).orderBy("ts")
    got = [(r.ts, r.page, r.userid, r.firstname, r.lastname, r.status, r.iteminsession, r.artist) for r in rows.collect()]
    assert got == [(None,) * 8, (1772000000001, "Home", 7, "A", None, 2, None, None),
                   (1772000000002, "Home", None, None, None, 2, None, None), (1772000000003, "Home", None, None, None, 2, None, None)]
    for letter in "AB":
        (tmp_path / "songs" / letter / "C").mkdir(parents=True)
        (tmp_path / "songs" / letter / "C" / "TR.json").write_text(json.dumps({"song_id": f"SO{letter}", "year": 2001}, indent=1))
    loads.stage_reload(spark, f"{ns}.songs", str(tmp_path / "songs"), "json", "songs")
    assert sorted(r.song_id for r in spark.table(f"{ns}.songs").collect()) == ["SOA", "SOB"]
    (tmp_path / "empty" / "deeper").mkdir(parents=True)
    (tmp_path / "empty" / "_SUCCESS").write_text("")
    for path in (tmp_path / "empty", tmp_path / "missing"):
        with pytest.raises(FileNotFoundError):
            loads.stage_reload(spark, f"{ns}.songs", str(path), "json", "songs")
    with pytest.raises(ValueError):
        loads.stage_json_paths(spark, f"{ns}.events", str(tmp_path / "log"), paths[1:])
    assert spark.table(f"{ns}.songs").count() == 2 and spark.table(f"{ns}.events").count() == 4


def test_stored_keys_stay_where_they_are(spark):
    ns = loads.new_namespace(spark, "t")
    ensure_tables(spark, ns, {"users": loads.USERS, "plain": loads.USERS}, keys={"users": "user_id"})
    user = lambda n: spark.range(n).select("id", F.lit("a"), F.lit("b"), F.lit("F"), F.lit("free")).toDF(*loads.USERS.names)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moves = {}
        for table in ("users", "plain"):
            assert [loads.insert_missing(spark, f"{ns}.{table}", user(n), ["user_id"]).count() for n in (50, 80, 80)] == [50, 30, 0]
            incoming = user(90).withColumn("user_id", F.col("user_id").cast("int"))
            plan = rows_with_new_keys(incoming, spark.table(f"{ns}.{table}"), ["user_id"])._jdf.queryExecution().executedPlan().toString()
            moves[table] = plan.count("Exchange hashpartitioning")
        assert moves == {"users": 1, "plain": 2}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_star_tables_reset_empties_every_table(spark):
    root = sf_dir("sf0.001")
    got = {r.table_name: (r.rows_before, r.rows_after) for r in loads.star_tables_reset(spark, root).collect()}
    log, songs = spark.read.parquet(f"{root}/play_log.parquet"), spark.read.parquet(f"{root}/song_files.parquet")
    want = {"staging_events": log.count(), "staging_songs": songs.count(), "songplays": star.title_matched_plays(log, songs).count(),
            "users": star.build_dim_users(log).count(), "songs": star.build_dim_songs(songs).count(),
            "artists": star.build_dim_artists(songs).count(), "time": star.build_dim_time_all_events(log).count()}
    assert got == {name: (rows, 0) for name, rows in want.items()}


def test_daily_loads_of_the_same_files_add_nothing(spark):
    root, ns = sf_dir("sf0.001"), loads.new_namespace(spark, "t")
    log, songs = spark.read.parquet(f"{root}/play_log.parquet"), spark.read.parquet(f"{root}/song_files.parquet")
    ensure_tables(spark, ns, loads.WAREHOUSE_TABLES)
    assert any(loads.warehouse_load_once(spark, ns, log, songs).values())
    assert not any(loads.warehouse_load_once(spark, ns, log, songs).values())


def test_upsert_writes_only_touched_buckets(spark, tmp_path):
    # Made-up plays: session, item, title, file.
    def extract(*plays):
        rows = [(s, i, "A", t, 1.0, f"{day}.json", 1) for s, i, t, day in plays]
        return spark.createDataFrame(rows, "sessionId long, itemInSession int, artist string, song string, length double, source_file string, ts long")

    def merge(*plays):
        table = loads.upsert_files(spark, str(tmp_path), extract(*plays), bucket_sessions=10)
        return sorted((r.session_id, r.session_item_number, r.song_title) for r in table.collect())

    merge((1, 0, "a", 1), (15, 0, "b", 1), (27, 3, "c", 1))
    assert merge((15, 0, "new", 2), (16, 0, "d", 2)) == [(1, 0, "a"), (15, 0, "new"), (16, 0, "d"), (27, 3, "c")]
    second = next(tmp_path.glob("version-2-*"))
    assert [p.name for p in second.glob("bucket=*")] == ["bucket=1"]
    assert merge((15, 0, "old", 1)) == merge() == [(1, 0, "a"), (15, 0, "new"), (16, 0, "d"), (27, 3, "c")]
    assert len(list(tmp_path.glob("version-*"))) == 2


def test_backfill_adds_late_matches_once(spark, tmp_path):
    root = sf_dir("sf0.001")
    log, songs = spark.read.parquet(f"{root}/play_log.parquet"), spark.read.parquet(f"{root}/song_files.parquet")
    loads.backfill_fact(spark, str(tmp_path), log, songs.filter("path < 'song_data/N'"))
    loads.backfill_fact(spark, str(tmp_path), log, songs)
    assert loads.backfill_fact(spark, str(tmp_path), log, songs).count() == 0
    whole = star.songplays_keyed(spark, root)
    assert loads.read_backfilled_fact(spark, str(tmp_path)).exceptAll(whole).count() == 0
    assert loads.read_backfilled_fact(spark, str(tmp_path)).count() == whole.count()


def test_unknown_load_mode_changes_no_table(spark):
    ns = loads.new_namespace(spark, "t")
    ensure_tables(spark, ns, {"users": loads.USERS})
    good = loads.TableLoad("users", "SELECT 1, 'a', 'b', 'F', 'free'", "insert")
    with pytest.raises(ValueError):
        loads.run_sql_loads(spark, ns, [good, loads.TableLoad("users", "SELECT 1", "merge")])
    assert spark.table(f"{ns}.users").count() == 0
    assert loads.run_sql_loads(spark, ns, [good, good]).collect()[1].stored_rows == 2


def test_second_title_load_keeps_one_copy_of_its_rows(spark):
    root = sf_dir("sf0.001")
    log, songs = spark.read.parquet(f"{root}/play_log.parquet"), spark.read.parquet(f"{root}/song_files.parquet")
    ns = loads.new_namespace(spark, "t")
    ensure_tables(spark, ns, {"songplays": loads.SONGPLAYS_SERIAL})
    plays = star.title_matched_plays(log, songs)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    kept = set(folder.glob("rdd-*"))
    early = plays.filter("start_time < '2026-04-01'")
    assert loads.second_title_load(spark, f"{ns}.songplays", early).count() == early.count() > 0
    added = loads.second_title_load(spark, f"{ns}.songplays", plays)
    assert sorted(map(str, added.collect())) == sorted(map(str, plays.filter("start_time >= '2026-04-01'").collect()))
    assert loads.second_title_load(spark, f"{ns}.songplays", plays).count() == 0
    assert added.count() + early.count() == spark.table(f"{ns}.songplays").select("songplay_id").distinct().count()
    assert set(folder.glob("rdd-*")) == kept


def test_tables_are_stored_compactly(spark):
    ns = loads.new_namespace(spark, "t")
    ensure_tables(spark, ns, {"users": loads.USERS})
    user = spark.range(5).select("id", F.lit("a"), F.lit("b"), F.lit("F"), F.lit("free"))
    loads.fact_append(spark, f"{ns}.users", user)
    files = spark.table(f"{ns}.users").inputFiles()
    assert files and all(".zstd." in f for f in files)


def test_warehouse_fact_holds_the_title_matched_plays(spark):
    root = sf_dir("sf0.001")
    log, songs = spark.read.parquet(f"{root}/play_log.parquet"), spark.read.parquet(f"{root}/song_files.parquet")
    ns = loads.new_namespace(spark, "t")
    ensure_tables(spark, ns, loads.WAREHOUSE_TABLES)
    loads.warehouse_load_once(spark, ns, log, songs)
    stored = spark.table(f"{ns}.songplays").drop("songplay_id")
    assert sorted(map(str, stored.collect())) == sorted(map(str, star.title_matched_plays(log, songs).select(*stored.columns).collect()))
    plan = loads._title_matched_from_staging(spark.table(f"{ns}.staging_events"), spark.table(f"{ns}.staging_songs"))
    # Repeats are removed first: most pairs come straight from the join.
    top = plan._jdf.queryExecution().optimizedPlan()
    assert top.nodeName() == "Union" and "Aggregate" not in [top.children().apply(0).nodeName(), top.children().apply(0).children().apply(0).nodeName()]


def test_sql_loads_store_only_what_they_replace(spark, monkeypatch):
    """An added row is written once; a text may leave a column NULL and read the table it replaces."""
    ns = loads.new_namespace(spark, "t")
    ensure_tables(spark, ns, {"users": loads.USERS})
    stored, store = [], loads.materialize
    monkeypatch.setattr(loads, "materialize", lambda df: stored.append(1) or store(df))
    add = loads.TableLoad("users", "SELECT id, NULL, 'b', 'F', 'free' FROM range(5)", "insert")
    cut = loads.TableLoad("users", "SELECT * FROM users WHERE user_id < 3", "overwrite")
    report = loads.run_sql_loads(spark, ns, [add, add, cut]).collect()
    assert [(r.rows_written, r.stored_rows) for r in report] == [(5, 5), (5, 10), (6, 6)] and len(stored) == 1


def test_intermediate_tables_are_packed(spark):
    rows = loads.materialize(spark.range(5))
    assert rows.count() == 5 and all(".zstd." in f for f in rows.inputFiles())
    assert loads.materialize(spark.range(5).filter("id > 9")).count() == 0


def test_stored_plays_are_left_out_before_they_are_paired(spark):
    # Made-up plays of one title that two songs share; one play has no listener.
    event = lambda ts, user: tuple({"page": "NextSong", "song": "T", "ts": ts, "userid": user, "sessionid": 1}.get(c) for c in loads.STAGING_EVENTS.names)
    log = lambda *plays: spark.createDataFrame([event(*p) for p in plays], loads.STAGING_EVENTS)
    songs = spark.createDataFrame([("T", "S1", "A"), ("T", "S2", "A")], "title string, song_id string, artist_id string")
    stored = loads._title_matched_from_staging(log((1_000, None), (2_000, 7), (90_000, 7)), songs)
    new = loads._title_matched_from_staging(log((1_500, None), (2_000, 7), (2_000, 8), (3_000, None)), songs, stored)
    assert sorted((r.start_time.second, r.user_id or 0, r.song_id) for r in new.collect()) == [
        (2, 8, "S1"), (2, 8, "S2"), (3, 0, "S1"), (3, 0, "S2")]
    assert loads._title_matched_from_staging(log(), songs, stored).count() == 0


def test_a_later_load_compares_only_stored_plays_of_its_period(spark, monkeypatch):
    # Made-up plays, one per second given.
    event = lambda second: tuple({"page": "NextSong", "song": "T", "ts": second * 1_000, "userid": 7, "sessionid": 1}.get(c) for c in loads.STAGING_EVENTS.names)
    log = lambda *seconds: spark.createDataFrame([event(s) for s in seconds], loads.STAGING_EVENTS)
    songs = spark.createDataFrame([("T", "S1", "A")], "title string, song_id string, artist_id string")
    stored = loads._title_matched_from_staging(log(1, 5, 6, 9), songs)
    compared, new_rows = [], loads.rows_with_new_keys
    monkeypatch.setattr(loads, "rows_with_new_keys", lambda rows, kept, *keys: compared.append(kept.count()) or new_rows(rows, kept, *keys))
    new = loads._title_matched_from_staging(log(5, 6, 7, 8), songs, stored)
    assert sorted(r.start_time.second for r in new.collect()) == [7, 8] and compared == [2]
