"""Append-only raw tables that know which files they hold.

Each load writes its rows to a folder of its own and then, last, one small file
that lists the landed files it took. A load counts only from then on: rows of a
load that stopped before are never read, and the next load takes its files again.
Choosing new files and reading the table go by these lists, not by a scan of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.tables import path_exists

FILE = ["file_path", "file_modified"]
FILES_SCHEMA = "file_path string, file_modified timestamp_ntz, load string"
# The load that stands for rows delivered before the table was kept this way.
DELIVERED = "delivered"


def _files_path(target: str) -> str:
    return f"{target.rstrip('/')}__files"


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """file_path, file_modified and load of every file that a finished load took."""
    path = _files_path(target)
    if not path_exists(spark, path):
        return spark.createDataFrame([], FILES_SCHEMA)
    return spark.read.schema(FILES_SCHEMA).parquet(path)


def _list_files(files: DataFrame, target: str, load: str) -> None:
    # One row for each file, in one part file: it appears whole or not at all.
    files.select(*FILE).distinct().coalesce(1).write.mode("overwrite").parquet(f"{_files_path(target)}/load={load}")


def list_delivered(spark: SparkSession, target: str, files: DataFrame) -> None:
    """Let the files of rows that are kept elsewhere count as loaded. Only the first call reads them."""
    if loaded_files(spark, target).where(F.col("load") == DELIVERED).isEmpty():
        _list_files(files, target, DELIVERED)


def new_files(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """The rows whose file (by path and modification time) no finished load took."""
    return rows.join(loaded_files(spark, target).select(*FILE), FILE, "left_anti").select(*rows.columns)


def load_name(files: DataFrame) -> str | None:
    """A name that is the same for the same files, so that a repeated load replaces its own leftovers; None
    without files."""
    n, mark = files.select(*FILE).distinct().agg(F.count("*"), F.bit_xor(F.xxhash64(*FILE))).first()
    return f"{mark % 2**64:016x}-{n}" if n else None


def append(spark: SparkSession, rows: DataFrame, files: DataFrame, target: str, load: str) -> DataFrame:
    """Append ``rows`` as one load of ``files`` and return them as stored."""
    path = f"{target.rstrip('/')}/load={load}"
    rows.write.mode("overwrite").parquet(path)
    _list_files(files, target, load)
    return spark.read.schema(rows.schema).parquet(path)


def read_loaded(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame | None:
    """All rows of finished loads, or None before the first load."""
    if not path_exists(spark, target):
        return None
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType())])).parquet(target)
    finished = loaded_files(spark, target).select("load").distinct()
    return stored.join(F.broadcast(finished), "load", "left_semi").select(*schema.names)


def pending_loads(spark: SparkSession, target: str, log: str) -> list[str]:
    """Finished loads of ``target`` that ``log`` does not name as passed on. One name a load reaches the driver."""
    names = loaded_files(spark, target).where(F.col("load") != DELIVERED).select("load").distinct()
    if path_exists(spark, log):
        names = names.join(spark.read.schema("name string").parquet(log), F.col("load") == F.col("name"), "left_anti")
    return sorted(r[0] for r in names.collect())


def log_loads(spark: SparkSession, names: list[str], log: str) -> None:
    """Note loads as passed on, once everything built from them is written."""
    spark.createDataFrame([(n,) for n in names], "name string").coalesce(1).write.mode("append").parquet(log)


def read_loads(spark: SparkSession, target: str, schema: T.StructType, names: list[str]) -> DataFrame:
    """The rows of the named loads."""
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType())])).parquet(target)
    return stored.where(F.col("load").isin(names)).select(*schema.names)
