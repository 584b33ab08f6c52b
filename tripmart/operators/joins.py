"""Joins that Spark has no single operator for.

``band_join`` turns a range condition ``|left_point - right_point| <= width``
into an equi-join on a bin of width ``width``: each right row is copied into
the bins b-1, b and b+1, the left row keeps its own bin, and the original
range predicates stay as the residual condition. Each pair meets in exactly one
bin, so a left join keeps its meaning, and Spark can use a hash join instead of
a nested loop that compares every pair.
Whether a side is broadcast is left to Spark, which goes by its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000)


def time_bin(ts: Column, width_seconds: int) -> Column:
    return F.floor(epoch_seconds(ts) / F.lit(width_seconds)).cast("bigint")


def band_join(left: DataFrame, right: DataFrame, left_time: Column, right_time_col: str,
              width_seconds: int, condition: Column, how: str = "left") -> DataFrame:
    """Join ``left`` to ``right`` where ``condition`` holds, using time bins.

    ``condition`` must imply ``|left_time - right_time| <= width_seconds``;
    the bins only select candidates and ``condition`` decides.
    """
    binned_right = right.withColumn(
        "_bin", F.explode(F.array(*[time_bin(F.col(right_time_col), width_seconds) + F.lit(d)
                                    for d in (-1, 0, 1)])))
    binned_left = left.withColumn("_bin", time_bin(left_time, width_seconds))
    joined = binned_left.join(binned_right, (binned_left["_bin"] == binned_right["_bin"]) & condition, how)
    return joined.drop(binned_left["_bin"]).drop(binned_right["_bin"])
