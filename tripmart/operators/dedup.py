"""Keep one row per key under an explicit total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key (NULL key parts group together) under ``order``.

    Spark plans ``row_number() == 1`` with a group limit on both sides of the
    shuffle, so only one candidate per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def repeats(df: DataFrame, keys: Sequence[str]) -> bool:
    """Whether two rows are equal in ``keys``, NULL equal to NULL.

    Only a hash of the keys is shuffled. Rows whose hash repeats are then compared by the keys themselves."""
    mark = F.xxhash64(*keys)
    again = df.groupBy(mark.alias("_mark")).count().where("count > 1").select("_mark")
    if again.isEmpty():
        return False
    alike = df.join(again, mark == F.col("_mark"), "left_semi")
    return not alike.groupBy(*keys).count().where("count > 1").isEmpty()


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per non-NULL key, the row delivered last: newest file time, then highest
    row number, then lowest file name.

    Few keys repeat, so rows are shuffled before anything is sorted. Otherwise
    each task would first sort all rows of its part of the files, to drop hardly any."""
    return first_per_key(
        drop_null_keys(df, keys).repartition(*keys), keys,
        [F.col("metadata_file_last_modified").desc_nulls_last(),
         F.col("metadata_file_row_number").desc_nulls_last(),
         F.col("metadata_filename").asc_nulls_last()])
