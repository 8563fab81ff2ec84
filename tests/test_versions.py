import random

import pytest

from playlake.plans import check_sql, versions

from conftest import assert_same_rows, sf_dir

DAY = 86_400_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_with_versions_matches_sql(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(versions.songplays_user_versions(spark, root), check_sql("songplays_user_versions"), root)


def test_versions_against_a_plain_scan(spark):
    # Made-up listeners: one with rows on many days, repeated times, NULLs and returns to earlier attributes.
    rnd = random.Random(4)
    log = [(str(rnd.choice([1, 1, 1, 2, 3])), rnd.randrange(0, 90 * DAY, DAY // 4), rnd.choice(["free", "paid"]),
            rnd.choice(["A", None]), "L", None) for _ in range(600)] + [("", 5, "free", "x", "y", None), (None, 6, "free", "x", "y", None)]
    frame = spark.createDataFrame(log, "userId string, ts long, level string, firstName string, lastName string, gender string")
    low = lambda state: tuple((v is not None, v or "") for v in state)
    best = {}
    for user, ts, *state in log:
        if user and low(state) > low(best.get((int(user), ts), (None,) * 4)):
            best[int(user), ts] = state
    want = []
    for (user, ts), state in sorted(best.items()):
        if not want or want[-1][0] != user or want[-1][3] != state:
            want.append([user, want[-1][1] + 1 if want and want[-1][0] == user else 1, ts, state])
    stored = versions.build_user_versions(frame)
    table = stored.orderBy("user_id", "from_ms").collect()
    assert [[r.user_id, r.version, r.from_ms, [r.level, r.first_name, r.last_name, r.gender]] for r in table] == want
    plays = [(rnd.choice([1, 2, 3, 4, None]), rnd.randrange(-DAY, 100 * DAY)) for _ in range(400)] + [(1, want[3][2]), (1, want[3][2] - 1)]
    got = versions.with_valid_version(spark.createDataFrame(plays, "user_id int, ts long"), stored, period_days=7).collect()
    valid = lambda user, ts: max((v for u, v, start, _ in want if u == user and start <= ts), default=None)
    key = lambda row: tuple((v is not None, v or 0) for v in row)
    assert sorted(((r.user_id, r.ts, r.version) for r in got), key=key) == sorted(((u, t, valid(u, t)) for u, t in plays), key=key)
