"""Timestamp snapshots and type 2 runs on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tripmart.functions.columns import MAX_DATE
from tripmart.operators.history import RepeatedOpenKeyError, as_of, scd2, snapshot

T0 = dt.datetime(2020, 1, 1)
T1 = dt.datetime(2020, 2, 1)
T2 = dt.datetime(2020, 3, 1)
SCHEMA = "k bigint, v string, t timestamp_ntz, f string, n bigint"


def _rows(df):
    return sorted((r.k, r.v, r.updated_at, r.valid_to) for r in df.collect())


def test_first_run_keeps_every_row_open(spark):
    batch = spark.createDataFrame([(1, "a", T0, "f0", 1), (1, "a", T0, "f0", 1), (None, "x", T0, "f0", 2)], SCHEMA)
    hist = snapshot(None, batch, ["k"], "t", delivered_by=["f", "n", "t"])
    assert len(hist.collect()) == 3
    assert all(r.valid_to == MAX_DATE and r.valid_from == T0 for r in hist.collect())


def test_newer_time_closes_and_adds_equal_or_older_does_nothing(spark):
    first = spark.createDataFrame([(1, "a", T1, "f1", 1), (2, "b", T1, "f1", 2), (3, "c", T1, "f1", 3)], SCHEMA)
    hist = snapshot(None, first, ["k"], "t")
    # Key 1 newer (same values still version), key 2 equal time, key 3 older, key 4 new.
    batch = spark.createDataFrame([(1, "a", T2, "f2", 1), (2, "B", T1, "f2", 2), (3, "C", T0, "f0", 3),
                                   (4, "d", T2, "f2", 4)], SCHEMA)
    out = _rows(snapshot(hist, batch, ["k"], "t"))
    assert out == [(1, "a", T1, T2), (1, "a", T2, MAX_DATE), (2, "b", T1, MAX_DATE),
                   (3, "c", T1, MAX_DATE), (4, "d", T2, MAX_DATE)]


def test_null_key_never_matches(spark):
    hist = snapshot(None, spark.createDataFrame([(None, "a", T0, "f0", 1)], SCHEMA), ["k"], "t")
    out = snapshot(hist, spark.createDataFrame([(None, "b", T1, "f1", 1)], SCHEMA), ["k"], "t")
    assert sorted(r.valid_to for r in out.collect()) == [MAX_DATE, MAX_DATE]


def test_batch_repeating_open_key_is_refused(spark):
    hist = snapshot(None, spark.createDataFrame([(1, "a", T0, "f0", 1)], SCHEMA), ["k"], "t")
    batch = spark.createDataFrame([(1, "b", T1, "f1", 1), (1, "c", T2, "f2", 1)], SCHEMA)
    with pytest.raises(RepeatedOpenKeyError):
        snapshot(hist, batch, ["k"], "t")
    with pytest.raises(RepeatedOpenKeyError):
        snapshot(hist, batch, ["k"], "t", refuse="changing_repeat")


def test_reapplying_the_same_batch_changes_nothing(spark):
    # Key 1 arrives twice in one delivery (a file loaded twice) and once earlier.
    batch = spark.createDataFrame([(1, "a", T0, "f0", 1), (1, "b", T1, "f1", 1), (1, "b", T1, "f1", 1),
                                   (2, "c", T1, "f1", 2)], SCHEMA)
    hist = snapshot(None, batch, ["k"], "t", delivered_by=["f", "n", "t"])
    again = snapshot(hist, batch, ["k"], "t", refuse="changing_repeat", delivered_by=["f", "n", "t"])
    assert _rows(again) == _rows(hist)


def test_as_of_reads_versions_in_force(spark):
    hist = snapshot(None, spark.createDataFrame([(1, "a", T0, "f0", 1)], SCHEMA), ["k"], "t")
    hist = snapshot(hist, spark.createDataFrame([(1, "b", T2, "f2", 1)], SCHEMA), ["k"], "t")
    from pyspark.sql import functions as F
    assert [r.v for r in as_of(hist, F.lit(T1).cast("timestamp_ntz")).collect()] == ["a"]
    assert [r.v for r in as_of(hist, F.lit(T2).cast("timestamp_ntz")).collect()] == ["b"]


@pytest.mark.parametrize("runs,expected", [
    ("rank_difference", ["A", "B"]),
    ("exact", ["A", "B", "A"]),
])
def test_scd2_island_grouping_and_exact_runs(spark, runs, expected):
    # Attribute goes A, B, A over three update times.
    df = spark.createDataFrame([(T0, "A", dt.datetime(2016, 1, 1, 0)), (T0, "B", dt.datetime(2016, 1, 2)),
                                (T0, "A", dt.datetime(2016, 1, 3))], "key timestamp_ntz, attr string, ts timestamp_ntz")
    out = scd2(df, "thing", "key", ["attr"], "ts", runs=runs).orderBy("scd_valid_from").collect()
    assert [r.attr for r in out] == expected
    assert out[0].scd_valid_from == dt.datetime(1900, 1, 1)
    assert out[-1].scd_valid_to == MAX_DATE and out[-1].scd_current_flag == "Y"
    assert all(r.scd_current_flag == "N" for r in out[:-1])
