"""History operators: timestamp snapshots, type 2 dimensions and as-of reads.

* ``snapshot`` applies a batch to a history with the timestamp rule: a strictly
  newer update time closes the open version and adds one; equal or older times
  change nothing; keys absent from the batch stay open.
* ``scd2`` turns a version table into type 2 runs with validity intervals, in
  the island grouping the published dimension uses or in exact change mode.
* ``as_of`` reads a history as it was known at a given time.

All of them are joins and windows partitioned by the key, so each key's work
stays in one task while keys spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import MAX_DATE, MIN_DATE, ntz, surrogate_key

HISTORY_COLUMNS = ["version_id", "updated_at", "valid_from", "valid_to"]


class RepeatedOpenKeyError(ValueError):
    """A batch holds more than one row for a key that has an open version."""


def _non_null(keys: Sequence[str], prefix: str = "") -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(prefix + k).isNotNull()
    return cond


def version_id(keys: Sequence[str], updated_at: str = "updated_at",
               timestamp_keys: Sequence[str] = ()) -> Column:
    """Text id equal exactly for rows equal in (keys, updated_at)."""
    parts = list(keys) + [updated_at]
    flags = [k in timestamp_keys for k in keys] + [True]
    return surrogate_key(*parts, timestamp_parts=flags)


def new_versions(batch: DataFrame, keys: Sequence[str], updated_at_col: str,
                 timestamp_keys: Sequence[str] = ()) -> DataFrame:
    """Batch rows as open versions: updated_at = valid_from = the batch time."""
    t = F.col(updated_at_col)
    return (batch
            .withColumn("updated_at", t)
            .withColumn("version_id", version_id(keys, "updated_at", timestamp_keys))
            .withColumn("valid_from", t)
            .withColumn("valid_to", ntz(MAX_DATE))
            .select(*batch.columns, *HISTORY_COLUMNS))


def repeated_open_keys(history: DataFrame, batch: DataFrame, keys: Sequence[str],
                       updated_at_col: str | None = None) -> DataFrame:
    """Keys with an open version that occur in more than one batch row.

    With ``updated_at_col`` only batch rows strictly newer than the open
    version count, that is the rows that would close it: repeats at equal or
    older times change nothing, so a rerun of the same batch passes.
    """
    opened = history.where(F.col("valid_to") == ntz(MAX_DATE)).where(_non_null(keys))
    rows = batch.where(_non_null(keys))
    if updated_at_col is None:
        open_keys = opened.select(*keys).distinct()
        repeated = rows.groupBy(*keys).count().where(F.col("count") > 1)
        return repeated.join(open_keys, list(keys), "left_semi")
    open_times = opened.groupBy(*keys).agg(F.min("updated_at").alias("_open_t"))
    newer = rows.join(open_times, list(keys)).where(F.col(updated_at_col) > F.col("_open_t"))
    return newer.groupBy(*keys).count().where(F.col("count") > 1)


def snapshot(history: DataFrame | None, batch: DataFrame, keys: Sequence[str],
             updated_at_col: str, timestamp_keys: Sequence[str] = (),
             refuse: str = "any_repeat", delivered_by: Sequence[str] = ()) -> DataFrame:
    """Apply ``batch`` to ``history`` with the timestamp rule.

    Keys with a NULL part never match, so such batch rows always add a
    version. The call fails before anything is built when the batch repeats a
    key that has an open version: any repeat with ``refuse="any_repeat"``,
    only repeats that would close the version with ``refuse="changing_repeat"``,
    never with ``refuse="none"``.

    ``delivered_by`` names columns that identify a delivered row (file,
    row number, file time). Batch rows whose delivery the history already
    holds are dropped first, so reapplying a batch changes nothing.
    """
    if history is None:
        return new_versions(batch, keys, updated_at_col, timestamp_keys)
    if refuse == "any_repeat":
        _refuse(repeated_open_keys(history, batch, keys))
    if delivered_by:
        held = history.select(*delivered_by).distinct()
        batch = batch.join(held, list(delivered_by), "left_anti")
    if refuse == "changing_repeat":
        _refuse(repeated_open_keys(history, batch, keys, updated_at_col))

    is_open = F.col("valid_to") == ntz(MAX_DATE)
    closed = history.where(~is_open)
    opened = history.where(is_open)

    # Newest batch time per key: one row per key, so the join cannot repeat
    # open versions. A key is refused above when more than one row would
    # close its version, so the newest time is the closing time.
    batch_times = (batch.where(_non_null(keys)).groupBy(*keys)
                   .agg(F.max(updated_at_col).alias("_batch_t")))
    touched = opened.join(batch_times, list(keys), "left")
    opened_after = touched.withColumn(
        "valid_to",
        F.when(F.col("_batch_t") > F.col("updated_at"), F.col("_batch_t"))
        .otherwise(F.col("valid_to"))).select(*history.columns)

    # Batch rows that open a version: no open row for the key, or an older one.
    oldest_open = (opened.where(_non_null(keys)).groupBy(*keys)
                   .agg(F.min("updated_at").alias("_open_min")))
    candidates = batch.join(oldest_open, list(keys), "left")
    adding = candidates.where(F.col("_open_min").isNull()
                              | (F.col("_open_min") < F.col(updated_at_col))).select(*batch.columns)
    added = new_versions(adding, keys, updated_at_col, timestamp_keys).select(*history.columns)
    return closed.unionByName(opened_after).unionByName(added)


def _refuse(repeated: DataFrame) -> None:
    bad = repeated.limit(1).collect()
    if bad:
        raise RepeatedOpenKeyError(f"batch repeats open key {bad[0].asDict()}")


def as_of(history: DataFrame, at: Column, valid_from: str = "valid_from",
          valid_to: str = "valid_to") -> DataFrame:
    """Versions in force at ``at``: valid_from <= at < valid_to."""
    return history.where((F.col(valid_from) <= at) & (at < F.col(valid_to)))


def _order_cols(ts: str, attrs: Sequence[str]) -> list[Column]:
    return [F.col(ts).asc_nulls_last()] + [F.col(a).asc_nulls_last() for a in attrs]


def scd2(df: DataFrame, name: str, key: str, attrs: Sequence[str], ts: str,
         runs: str = "rank_difference", key_is_timestamp: bool = True) -> DataFrame:
    """Type 2 dimension rows from a version table.

    Rows are ordered per key by ``ts`` then the attributes (NULLs last).

    ``runs="rank_difference"`` groups rows by ``row_number`` per key minus
    ``row_number`` per (key, attributes) and keeps the first row of each such
    island. This is the published grouping; it merges a return to an earlier
    value into that value's island, so A, B, A yields two rows with B current.

    ``runs="exact"`` starts a new run at every change of attributes compared
    NULL-safely with the previous row, so A, B, A yields three rows. Use it for
    new work.

    Output: ``scd_<name>_id``, key, attributes, ``scd_valid_from``,
    ``scd_valid_to`` and ``scd_current_flag``. The first run of a key starts at
    1900-01-01, the last ends at 9999-12-31 and carries flag 'Y'.
    """
    order = _order_cols(ts, attrs)
    by_key = Window.partitionBy(key).orderBy(*order)
    if runs == "rank_difference":
        by_value = Window.partitionBy(key, *attrs).orderBy(*order)
        islands = (df.withColumn("_r1", F.row_number().over(by_key))
                   .withColumn("_r2", F.row_number().over(by_value))
                   .withColumn("_island", F.col("_r1") - F.col("_r2")))
        by_island = Window.partitionBy(key, "_island").orderBy(*order)
        starts = (islands.withColumn("_ri", F.row_number().over(by_island))
                  .where(F.col("_ri") == 1)
                  .withColumn("_first", F.col("_r1") == 1))
    elif runs == "exact":
        changed = F.lit(False)
        for a in attrs:
            changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(by_key))
        marked = df.withColumn("_r1", F.row_number().over(by_key))
        starts = (marked.withColumn("_first", F.col("_r1") == 1)
                  .withColumn("_start", F.col("_first") | changed)
                  .where(F.col("_start")))
    else:
        raise ValueError(f"unknown runs mode {runs!r}")

    kept = Window.partitionBy(key).orderBy(*order)
    out = (starts
           .withColumn("scd_valid_from",
                       F.when(F.col("_first"), ntz(MIN_DATE)).otherwise(F.col(ts)))
           .withColumn("scd_valid_to", F.coalesce(F.lead(ts).over(kept), ntz(MAX_DATE)))
           .withColumn("scd_current_flag",
                       F.when(F.col("scd_valid_to") == ntz(MAX_DATE), "Y").otherwise("N")))
    id_col = f"scd_{name}_id"
    out = out.withColumn(id_col, surrogate_key(key, "scd_valid_from",
                                               timestamp_parts=[key_is_timestamp, True]))
    return out.select(id_col, key, *attrs, "scd_valid_from", "scd_valid_to", "scd_current_flag")
