"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlake.session import new_work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table and read back.  Spark then knows their size:
    it sends a small table to all tasks and shuffles for a large one."""
    path = f"{new_work_dir(rows.sparkSession, name)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
