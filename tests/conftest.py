import math
import os
import tempfile
import time
from datetime import date, datetime

import pytest

from playlake.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="playlake-test-")
    s = build_session(master="local[8]", app_name="playlake-tests", shuffle_partitions=8,
                      extra_conf={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"})
    s.sparkContext.setCheckpointDir(ckpt)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, float(f"{v:.9g}"))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, datetime):
        return (1, v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, date):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return (1, v)


def normalize_rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, root: str, columns=None):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["play_log", "song_files", "i94_records", "sas_label_lines"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns is not None:
        idx = [cols.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
        cols = list(columns)
    return cols, rows


def assert_same_rows(df, sql: str, root: str, ignore=()):
    cols = [c for c in df.columns if c not in ignore]
    got = normalize_rows(df.select(*cols).collect())
    dcols, drows = duckdb_rows(sql, root, cols)
    want = normalize_rows(drows)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    mism = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"
