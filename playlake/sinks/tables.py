"""Catalog tables: namespaces, typed table reset, positional loads, and
appends of rows whose key is not yet stored.

Tables are plain Parquet tables in a namespace whose folder lies under the
shared root.  Parquet tables have no DELETE, MERGE or enforced keys, so
"empty then load" is an overwrite insert, and "insert if missing" is an
anti join against the stored keys followed by an append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_MODES = ("overwrite", "insert")


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create the namespace (database) at ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, namespace: str, name: str, schema: T.StructType,
                 if_missing: bool = True, key: str | None = None) -> None:
    """Create a table; with a ``key`` its rows are stored in buckets by it, as
    many as the session's shuffles have partitions.  Looking for stored keys
    then moves only the incoming rows."""
    exists = "IF NOT EXISTS " if if_missing else ""
    buckets = f" CLUSTERED BY (`{key}`) INTO {spark.conf.get('spark.sql.shuffle.partitions')} BUCKETS" if key else ""
    spark.sql(f"CREATE TABLE {exists}`{namespace}`.`{name}` ({_ddl(schema)}) USING parquet OPTIONS (compression 'zstd'){buckets}")


def reset_tables(spark: SparkSession, namespace: str, specs: dict[str, T.StructType], keys: dict[str, str] | None = None) -> None:
    """Drop and recreate each table empty with its declared types."""
    for name, schema in specs.items():
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        create_table(spark, namespace, name, schema, if_missing=False, key=(keys or {}).get(name))


def ensure_tables(spark: SparkSession, namespace: str, specs: dict[str, T.StructType], keys: dict[str, str] | None = None) -> None:
    """Create missing tables, those named in ``keys`` in buckets by that column;
    never drop or empty an existing one."""
    for name, schema in specs.items():
        create_table(spark, namespace, name, schema, if_missing=True, key=(keys or {}).get(name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``df`` by position, cast to the table's declared types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a table of {len(schema.fields)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def insert_into(spark: SparkSession, table: str, df: DataFrame, overwrite: bool = False) -> None:
    """Load ``df`` into ``table`` by column position; ``overwrite`` empties the
    table first (in the same write)."""
    schema = spark.table(table).schema
    conform(df, schema).write.insertInto(table, overwrite=overwrite)


def insert_counted(spark: SparkSession, table: str, df: DataFrame) -> int:
    """Append ``df`` by column position; its rows, counted while they are written."""
    seen = Observation()
    insert_into(spark, table, df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


def dimension_load(spark: SparkSession, table: str, df: DataFrame, mode: str = "overwrite") -> None:
    """``overwrite`` replaces the table's rows, ``insert`` appends; any other
    mode is rejected before the table is touched."""
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    insert_into(spark, table, df, overwrite=(mode == "overwrite"))


def key_match(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"__stored_{k}"]) if null_safe else left[k] == right[f"__stored_{k}"]
        cond = c if cond is None else cond & c
    return cond


def rows_with_new_keys(incoming: DataFrame, stored: DataFrame, keys: list[str],
                       null_safe: bool = False) -> DataFrame:
    """Incoming rows whose key equals no stored key.  With ``null_safe`` NULL
    equals NULL; otherwise a row with a NULL key part never matches, and rows
    whose key is entirely NULL are left out."""
    stored_keys = stored.select(*[F.col(k).alias(f"__stored_{k}") for k in keys]).distinct()
    new = incoming.join(stored_keys, key_match(incoming, stored_keys, keys, null_safe), "left_anti")
    if not null_safe:
        new = new.filter(F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1
                         else F.col(keys[0]).isNotNull())
    return new
