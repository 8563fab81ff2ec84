from collections import defaultdict
from datetime import date, timedelta

import pytest

from playlake.plans import summaries

from conftest import sf_dir

DAY_MS = 86_400_000


def check_windows(rows, log):
    """Every window against the log itself, within the errors that sketches may have."""
    days = defaultdict(list)
    for r in log:
        if r.page == "NextSong" and r.ts is not None:
            days[date(1970, 1, 1) + timedelta(days=r.ts // DAY_MS)].append(r)
    assert {r.day for r in rows} == set(days) and len(rows) == len(days)
    for r in rows:
        window = lambda n: [p for d in range(n) for p in days.get(r.day - timedelta(days=d), ())]
        month = window(28)
        assert r.plays_28d == len(month)
        for got, rows_ in ((r.listeners_7d, window(7)), (r.listeners_28d, month)):
            exact = len({p.userId for p in rows_ if p.userId})
            assert abs(got - exact) <= 0.05 * exact
        lengths = sorted(p.length for p in month if p.length is not None)
        for got, share in ((r.median_length_28d, 0.5), (r.p95_length_28d, 0.95)):
            if not lengths:
                assert got is None
                continue
            first, last = lengths.index(got) + 1, len(lengths) - lengths[::-1].index(got)
            room = 0.01 * len(lengths) + 1
            assert first - room <= share * len(lengths) <= last + room


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_windows_against_the_log(spark, folder):
    root = sf_dir(folder)
    log = spark.read.parquet(f"{root}/play_log.parquet").select("page", "ts", "userId", "length").collect()
    check_windows(summaries.rolling_active_listeners(spark, root).collect(), log)


def test_late_files_bring_their_days_up_to_date(spark, tmp_path):
    # Made-up plays; the second file holds a late row of the first day, and a day without lengths.
    rows = [("NextSong", 5, "1", 10.0, "a"), ("NextSong", 6, "", 20.0, "a"), ("Home", 7, "2", None, "a"),
            ("NextSong", 8, "3", 30.0, "b"), ("NextSong", 40 * DAY_MS, None, None, "b")]
    log = spark.createDataFrame(rows, "page string, ts long, userId string, length double, source_file string")
    path = f"{tmp_path}/daily"
    first = summaries.build_rolling_listeners(summaries.update_summaries(spark, path, log.filter("source_file = 'a'"))).collect()
    assert [tuple(r)[1:] for r in first] == [(2, 1, 1, 10.0, 20.0)]
    for _ in range(2):  # the second time, no file is new
        table = summaries.update_summaries(spark, path, log)
    assert table.count() == 3
    got = summaries.build_rolling_listeners(table).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(3, 2, 2, 20.0, 30.0), (1, 0, 0, None, None)]
