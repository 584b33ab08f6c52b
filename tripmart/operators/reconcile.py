"""Table diff by key: which rows are identical, modified, removed, added or
carry a repeated key.

Both sides are tagged, put together and grouped by key once. A group is one row
with the number of rows on each side and one row of each, so the diff of all
keys that do not repeat can be read off it. Only if keys repeat, the sides are
read a second time for their rows, which are reported one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import ntz
from tripmart.session import new_workspace

# Bits of monotonically_increasing_id that hold the row position in its partition.
_POSITION_BITS = 33


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = f"{new_workspace(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reconcile(old: DataFrame, new: DataFrame, keys: Sequence[str], cols: Sequence[str],
              keep_identical: bool = True) -> DataFrame:
    """Rows of ``old`` (side a) and ``new`` (side b) labelled by status.

    Output columns: keys, cols, in_a, in_b, row_status, num_rows_in_status.
    A modified key gives two rows, the old values with in_a and the new ones
    with in_b. Floats and text compare exactly; NULL equals NULL, in keys too.
    A key that repeats on one side only does not match the other side's row.
    """
    names = [*keys, *cols]
    sides = old.select(*names, F.lit(True).alias("_a")).unionByName(new.select(*names, F.lit(False).alias("_a")))
    values = F.struct(*(cols or keys))
    groups = _stored(sides.groupBy(*keys).agg(
        F.count_if("_a").alias("_na"), F.count_if(~F.col("_a")).alias("_nb"),
        F.first(F.when(F.col("_a"), values), ignorenulls=True).alias("_old"),
        F.first(F.when(~F.col("_a"), values), ignorenulls=True).alias("_new")), "diff-keys")

    has_a, has_b = F.col("_na") == 1, F.col("_nb") == 1
    same = F.col("_old").eqNullSafe(F.col("_new"))

    def row(side: str, in_a: bool, in_b: bool, status: str) -> Column:
        return F.struct(F.lit(in_a).alias("in_a"), F.lit(in_b).alias("in_b"), F.lit(status).alias("row_status"),
                        F.col(side).alias("_values"))

    both = F.array(row("_old", True, True, "identical")) if keep_identical else None
    rows = (F.when(has_a & has_b & same, both)
            .when(has_a & has_b, F.array(row("_old", True, False, "modified"), row("_new", False, True, "modified")))
            .when(has_a, F.array(row("_old", True, False, "removed")))
            .when(has_b, F.array(row("_new", False, True, "added"))))
    out = groups.select(*keys, F.inline(rows)).select(
        *keys, *[F.col("_values")[c].alias(c) for c in cols], "in_a", "in_b", "row_status")

    repeated = groups.where("_na > 1 OR _nb > 1").select(*[F.col(k).alias(f"_{k}") for k in keys], "_na", "_nb")
    if not repeated.isEmpty():
        match = F.when(F.col("_a"), F.col("_na")).otherwise(F.col("_nb")) > 1
        for k in keys:
            match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
        out = out.unionByName(sides.join(repeated, match, "left_semi").select(
            *names, F.col("_a").alias("in_a"), (~F.col("_a")).alias("in_b"), F.lit("nonunique_pk").alias("row_status")))
    return with_status_counts(_stored(out, "diff-rows"))


def with_status_counts(df: DataFrame) -> DataFrame:
    """Add num_rows_in_status from a grouped count (one row per status) joined back."""
    counts = df.groupBy("row_status").agg(F.count(F.lit(1)).alias("num_rows_in_status"))
    return df.join(F.broadcast(counts), "row_status", "left").select(
        *[c for c in df.columns], "num_rows_in_status")


def dense_rank_within(spark: SparkSession, keys_df: DataFrame, group: str, order: Sequence[str],
                      workspace: str) -> DataFrame:
    """Exact dense rank of distinct (group, order...) tuples within each group,
    ascending with NULLs last, computed without sending a group to one task.

    The distinct tuples are range-partitioned and sorted; a row's position in
    its partition comes from ``monotonically_increasing_id`` of the sorted
    rows. The positions are written out once, so later reads agree; per
    (partition, group) counts then give each partition its offset.
    """
    sort_cols = [F.col(group).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in order]
    distinct = keys_df.select(group, *order).distinct()
    sorted_keys = distinct.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    positioned = sorted_keys.withColumn("_mid", F.monotonically_increasing_id()).select(
        group, *order,
        F.shiftright("_mid", _POSITION_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"))
    path = f"{workspace.rstrip('/')}/dense_rank_positions"
    positioned.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    blocks = stored.groupBy(group, "_pid").agg(F.min("_pos").alias("_first"), F.count("*").alias("_cnt"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    ranked = stored.join(F.broadcast(offsets.select(group, "_pid", "_first", "_offset")),
                         [group, "_pid"])
    return ranked.select(group, *order,
                         (F.col("_pos") - F.col("_first") + 1 + F.col("_offset")).alias("key_rank"))


def cap_per_status(spark: SparkSession, diff: DataFrame, keys: Sequence[str], limit: int,
                   workspace: str) -> DataFrame:
    """Rows whose key is among the first ``limit`` keys of its status, keys ranked
    ascending with NULLs last; both rows of a modified key stay or go together.
    num_rows_in_status keeps the counts before the cap."""
    ranks = dense_rank_within(spark, diff, "row_status", keys, workspace)
    kept = ranks.where(F.col("key_rank") <= limit).drop("key_rank")
    cond = None
    for c in ["row_status", *keys]:
        e = diff[c].eqNullSafe(kept[c])
        cond = e if cond is None else cond & e
    return diff.join(kept, cond, "left_semi")


def trip_audit(raw_trips: DataFrame, enriched: DataFrame) -> DataFrame:
    """Enriched trips (side b) against raw trips (side a) started up to the
    enriched table's newest start time, by (bike_id, start_time) on stop_time.
    'identical' rows are left out."""
    newest = enriched.agg(F.max("start_time")).first()[0]
    reached = F.lit(False) if newest is None else F.col("starttime") <= ntz(newest)
    old = raw_trips.where(reached).select(
        F.col("bikeid").alias("bike_id"), F.col("starttime").alias("start_time"), F.col("stoptime").alias("stop_time"))
    new = enriched.select("bike_id", "start_time", "stop_time")
    return reconcile(old, new, ["bike_id", "start_time"], ["stop_time"], keep_identical=False)
