import os

import pytest
from pyspark.errors import AnalysisException

from playlake.session import new_work_dir
from playlake.sinks.files import read_partitioned, write_partitioned

ROWS = [(1, 2000, "a b"), (2, 2000, "x/y=z%é"), (3, None, "a+b %2B"), (4, 2001, None), (5, 2001, ""), (6, 2001, "007"), (7, 2000, "a b")]


def _folders(path):
    return sorted(os.path.relpath(d, path) for d, _, files in os.walk(path) if any(f.endswith(".parquet") for f in files))


def test_small_folders_equal_those_of_sparks_writer(spark):
    rows, work = spark.createDataFrame(ROWS, "id long, year int, artist string"), new_work_dir(spark, "folders")
    paths = {n: f"{work}/{n}" for n in (1, 1000)}
    for many, path in paths.items():
        for mode in ("overwrite", "overwrite", "append", "ignore"):
            write_partitioned(rows, path, ["year", "artist"], mode, spread_by=["id"], many_folders=many)
        with pytest.raises(AnalysisException):
            write_partitioned(rows, path, ["year", "artist"], "errorifexists", many_folders=many)
    own, sparks = (spark.read.schema(rows.schema).parquet(p) for p in paths.values())
    assert own.count() == 2 * len(ROWS)
    assert own.exceptAll(sparks).isEmpty() and sparks.exceptAll(own).isEmpty()
    for path in paths.values():
        read = read_partitioned(spark, path, rows.schema, ["year", "artist"])
        assert read.schema == sparks.schema
        assert read.exceptAll(sparks).isEmpty() and sparks.exceptAll(read).isEmpty()
    assert _folders(paths[1]) == _folders(paths[1000])
    assert sorted(os.listdir(work)) == ["1", "1000"]


def test_many_folders_start_no_process_per_file(spark):
    """Spark's client leaves a checksum beside every file that it writes."""
    path = f"{new_work_dir(spark, 'folders')}/table"
    write_partitioned(spark.range(3000).selectExpr("id", "id % 1500 AS k"), path, ["k"])
    names = [f for folder, _, files in os.walk(path) for f in files if folder != path]
    assert len(_folders(path)) == 1500 and not [f for f in names if f.startswith(".")]
    assert spark.read.parquet(path).selectExpr("sum(id)", "sum(k)").first() == (4498500, 2248500)
