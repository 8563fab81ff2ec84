"""Readers for the raw input tables, stored as one Parquet table each.

``play_log``        one row per page hit of the streaming service, with the daily
                    file it arrived in (``source_file``)
``song_files``      the song catalogue as raw JSON documents, one per file path
``i94_records``     arrival records with coded fields
``sas_label_lines`` the code-label description file, one row per line
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAY_LOG = "play_log"
SONG_FILES = "song_files"
I94_RECORDS = "i94_records"
SAS_LABEL_LINES = "sas_label_lines"

# Fields of the activity log, in stored order.
LOG_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId", "source_file",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_play_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PLAY_LOG)


def read_song_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SONG_FILES)


def read_i94(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, I94_RECORDS)


def read_label_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SAS_LABEL_LINES)
