"""File sinks: quoted CSV, plain and partitioned Parquet, keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.session import mounted_path, path_exists
from playlake.sinks.folders import write_small_folders

# CSV options for an exact round trip: every field quoted, an inner quote
# doubled, nothing trimmed; NULL is an empty unquoted field and '' a quoted one.
QUOTED_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

WRITE_MODES = ("overwrite", "append", "errorifexists", "ignore")


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with a header line and every field in double quotes."""
    df.write.mode(mode).options(**QUOTED_CSV_OPTIONS).csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_quoted_csv`` back with their types."""
    return spark.read.schema(schema).options(**QUOTED_CSV_OPTIONS).option("mode", "FAILFAST") \
        .option("multiLine", "true").csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Unpartitioned Parquet write; ``errorifexists`` refuses to replace a table."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite",
                      spread_by: list[str] | None = None, folders_per_task: int = 64, many_folders: int = 1000) -> None:
    """Parquet partitioned by ``by``: one folder per value combination.

    Rows are range-partitioned on the partition columns followed by
    ``spread_by`` (a column with many values, such as an id).  Each write task
    then covers a contiguous run of folders: small folders are written
    together, one file each, and a folder too big for one task is split
    across several tasks instead of landing whole in one.  The task count is
    the larger of the shuffle partition setting and the number of folders
    divided by ``folders_per_task``, since writing many folders costs one file
    each regardless of their size.

    From ``many_folders`` on, a table on a mounted file system is written by
    :func:`write_small_folders`, at a fraction of the time per folder.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    folders = df.agg(F.approx_count_distinct(F.struct(*by)).alias("n")).first()["n"] or 0
    mounted = mounted_path(spark, path) if folders >= many_folders else None
    if mounted:
        folders_per_task *= 16
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-folders // folders_per_task), 1)
    order = list(by) + list(spread_by or [])
    rows = df.repartitionByRange(tasks, *order)
    if mounted and not (mode in ("ignore", "errorifexists") and path_exists(spark, path)):
        write_small_folders(rows, mounted, by, mode)
    else:
        rows.sortWithinPartitions(*by).write.mode(mode).partitionBy(*by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, by: list[str]) -> DataFrame:
    """Read a table written by ``write_partitioned``, of any number of folders.

    Spark's own search for partition values takes a time that grows with the
    square of their number.  Here each file's rows take them from its path."""
    rows = spark.read.schema(T.StructType([f for f in schema if f.name not in by])).option("recursiveFileLookup", "true").parquet(path)

    def value(name: str) -> F.Column:
        text = F.regexp_extract(F.col("_metadata.file_path"), f"^.*/{name}=([^/]*)/", 1)
        for _ in range(2):  # folder names are escaped, and the path is once more
            text = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
        return F.when(text != "__HIVE_DEFAULT_PARTITION__", text)

    return rows.select(*[value(f.name).cast(f.dataType).alias(f.name) if f.name in by else F.col(f.name) for f in schema])


def write_keyed_table(df: DataFrame, path: str, cluster_by: list[str], sort_by: list[str],
                      mode: str = "overwrite", partitions: int | None = None) -> None:
    """Write a query-first table: rows range-partitioned on the clustering key
    and sorted by the full key inside each file, so a lookup of one key reads
    few files and Parquet min/max statistics skip the rest."""
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    df.repartitionByRange(int(n), *cluster_by).sortWithinPartitions(*sort_by).write.mode(mode).parquet(path)
