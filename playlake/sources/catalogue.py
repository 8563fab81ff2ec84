"""Song catalogue: one JSON document per song file, parsed on the executors.

Keys are matched to columns by name; a missing key or a JSON null gives NULL,
extra keys are ignored, key order does not matter and escaped and raw
non-ASCII text decode to the same string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The catalogue record, in staging order.
CATALOGUE_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

CATALOGUE_COLUMNS = [f.name for f in CATALOGUE_SCHEMA.fields]


def parse_song_bodies(song_files: DataFrame, keep_path: bool = False) -> DataFrame:
    """One typed catalogue record per song file (repeated bodies kept).

    The record comes out of a generator (``inline`` of a one-element array),
    so each document is parsed once: filters on its fields stay above the
    parse instead of being pushed below it with a copy of the parser each.
    """
    rec = F.from_json(F.col("body"), CATALOGUE_SCHEMA, {"mode": "PERMISSIVE"})
    if keep_path:
        rec = F.struct(F.col("path"), *[rec[c].alias(c) for c in CATALOGUE_COLUMNS])
    return song_files.select(F.inline(F.array(rec)))


def json_lines(bodies: DataFrame, column: str = "body") -> DataFrame:
    """JSON documents as one line each.  A raw line break can only stand between
    JSON tokens (inside strings it must be escaped), so it is safe to blank."""
    return bodies.select(F.regexp_replace(F.col(column), r"[\r\n]+", " ").alias("value"))


def infer_song_json(song_files: DataFrame, work_dir: str) -> DataFrame:
    """Catalogue records under a schema inferred from the documents themselves.

    The schema is the union of all keys seen in any body, typed the way the JSON
    reader infers them (whole numbers as bigint, other numbers as double, text
    as string).  The bodies are written once as JSON lines under ``work_dir``
    and read back by the JSON reader, whose inference pass runs on executors.
    """
    spark = song_files.sparkSession
    path = f"{work_dir.rstrip('/')}/song_json_lines"
    json_lines(song_files).write.mode("overwrite").text(path)
    return spark.read.json(path)
