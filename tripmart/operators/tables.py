"""Keyed table maintenance on Parquet: upsert, partition rewrites and clustered writes.

Parquet has no MERGE, and a path cannot be overwritten while it is being read.
So a merge first writes the affected partitions to a staging folder (which also
cuts the lineage), then swaps them into the target with a dynamic partition
overwrite. Only the partitions the batch touches are rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
           null_safe: bool = False) -> DataFrame:
    """Batch rows replace target rows with equal keys, new keys are inserted,
    nothing is deleted. NULL key parts never match, so such target rows stay;
    with ``null_safe`` NULL equals NULL."""
    if target is None:
        return batch
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(batch[k]) if null_safe else target[k] == batch[k]
        cond = c if cond is None else cond & c
    kept = target.join(batch.select(*keys), cond, "left_anti") if keys else target.limit(0)
    return kept.unionByName(batch.select(*target.columns))


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return fs.exists(jpath)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet. A
    partitioned table without rows has no files, so it is read by its ``schema``."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Files of one task that may be open at once. Beyond them a task sorts its other rows by partition.
OPEN_FILES = 64
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_in_place(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Full rebuild of a partitioned table from rows that already lie together by partition, as in tables that grow
    by date. Each task writes the rows it has, with neither a shuffle nor a sort. Other rows end up in more files."""
    spark = df.sparkSession
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = ()) -> None:
    """Full rebuild of the table at ``path``.

    A partitioned table is first rebalanced on its partition columns: rows of
    one partition value meet in one task, so each task writes a few folders
    instead of one file per folder, and adaptive execution splits a large
    partition value over several tasks and merges small ones, without a
    sampling pass over the input. With ``cluster_by`` rows are also sorted
    within each task, so files carry narrow min/max ranges of those columns
    for readers that filter on them.
    """
    if partition_by:
        balanced = df.hint("rebalance", *partition_by)
        if cluster_by:
            balanced = balanced.sortWithinPartitions(*partition_by, *cluster_by)
        balanced.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str],
                    num_files: int | None = None) -> None:
    """Write range-partitioned and sorted by ``cluster_by`` so that each file
    covers a narrow range and readers skip files by their min/max statistics."""
    parts = num_files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    clustered = df.repartitionByRange(int(parts), *cluster_by).sortWithinPartitions(*cluster_by)
    clustered.write.mode("overwrite").parquet(path)


@contextmanager
def staged_copy(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """``df`` written beside ``path`` and read back, to replace a table that ``df`` itself reads.

    The copy is removed once the block has ended well. If the block fails, the
    copy stays, since it may be the only whole one."""
    spark = df.sparkSession
    stage = f"{path.rstrip('/')}__staging-{uuid.uuid4().hex[:12]}"
    write_table(df, stage, partition_by, cluster_by)
    yield spark.read.schema(df.schema).parquet(stage).select(*df.columns)
    fs, jpath = _hadoop_path(spark, stage)
    fs.delete(jpath, True)


def replace_table(df: DataFrame, path: str) -> None:
    """Full rebuild of a table from a result that may read the table's present rows."""
    with staged_copy(df, path) as staged:
        write_table(staged, path)


def touched_partitions(df: DataFrame, partition_col: str) -> Column:
    """Condition for the partitions that ``df`` holds, by literals, so that a scan skips all others.
    One value per partition reaches the driver."""
    values = [r[0] for r in df.select(partition_col).distinct().collect()]
    among = F.col(partition_col).isin([v for v in values if v is not None])
    return among | F.col(partition_col).isNull() if None in values else among


def upsert_table(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 partition_col: str, null_safe: bool = False) -> DataFrame:
    """Upsert ``batch`` into the Parquet table at ``path`` partitioned by ``partition_col``.

    The partition value must derive from the key, so a row never moves between
    partitions. Only partitions present in the batch are read and rewritten.
    Replaying the same batch gives the same table. See ``upsert`` for ``null_safe``. The first batch is written
    in place, so its rows should lie together by partition.
    """
    target = read_if_exists(spark, path, batch.schema)
    if target is None:
        write_in_place(batch, path, [partition_col])
    else:
        with staged_copy(batch, path) as rows:
            affected = target.where(touched_partitions(rows, partition_col))
            overwrite_partitions(spark, path, upsert(affected, rows, keys, null_safe), partition_col)
    return spark.read.schema(batch.schema).parquet(path)


def overwrite_partitions(spark: SparkSession, path: str, df: DataFrame, partition_col: str,
                         cluster_by: Sequence[str] = ()) -> None:
    """Replace the partitions of ``path`` that ``df`` holds, through a staging copy."""
    if not path_exists(spark, path):
        write_table(df, path, [partition_col], cluster_by)
        return
    with staged_copy(df, path, [partition_col], cluster_by) as staged:
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
