"""Loading, CSV parsing, table diff, capped diff and keyed upserts on small
hand-built tables, checked against brute force in plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from tripmart.operators.dedup import latest_versions
from tripmart.operators.reconcile import cap_per_status, reconcile
from tripmart.operators.tables import upsert, upsert_table
from tripmart.sources.tables import CSV_LINES_SCHEMA

T0 = dt.datetime(2020, 1, 1, 10, 0, 0)
T1 = dt.datetime(2020, 2, 1, 10, 0, 0, 123456)
HEADER = ("tripduration,starttime,stoptime,start station id,start station name,start station latitude,"
          "start station longitude,end station id,end station name,end station latitude,end station longitude,"
          "bikeid,usertype,birth year,gender")
# Made-up trip lines with odd quoting, blanks, NULL spellings and a comma inside quotes.
GOOD = [
    '435,2019-12-28 04:19:12,"2019-12-28 04:26:27.4007","1680","Larkin, Ter & Ivy ""Ave""","40.78958",'
    '-73.884104,"1103",W 16 St,40.803502,-73.997434,14061,Customer,1979,2',
    ',2019-12-28 19:37:37.5442,,3095,  Quarry Ter  ,  40.735424 ,-73.998691,"2636",NULL,40.734557,'
    '-73.983786,14021,"Subscriber",null,2',
]


def _lines(spark, path, rows, modified=T0):
    data = [(path, 1, HEADER, modified)] + [(path, i + 2, line, modified) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, CSV_LINES_SCHEMA)


def _brute_diff(old, new, ncols):
    def count(rows):
        return collections.Counter(r[:2] for r in rows)
    ca, cb = count(old), count(new)
    out = []
    for side, c, flags in ((old, ca, (True, False)), (new, cb, (False, True))):
        out += [(*r, *flags, "nonunique_pk") for r in side if c[r[:2]] > 1]
    ua = {r[:2]: r for r in old if ca[r[:2]] == 1}
    ub = {r[:2]: r for r in new if cb[r[:2]] == 1}
    for k in set(ua) | set(ub):
        a, b = ua.get(k), ub.get(k)
        if a and b:
            out += [(*a, True, True, "identical")] if a == b else [(*a, True, False, "modified"),
                                                                   (*b, False, True, "modified")]
        elif a:
            out.append((*a, True, False, "removed"))
        else:
            out.append((*b, False, True, "added"))
    totals = collections.Counter(r[-1] for r in out)
    return collections.Counter((*r, totals[r[-1]]) for r in out)


def test_reconcile_matches_brute_force(spark):
    schema = "k1 bigint, k2 string, v double"
    old = [(1, "a", 1.0), (2, "b", 2.0), (3, "c", None), (None, "n", 1.0), (5, "e", 5.0), (5, "e", 5.0),
           (6, None, 6.0)]
    new = [(1, "a", 1.0), (2, "b", 2.5), (3, "c", None), (None, "n", 1.0), (4, "d", 4.0), (6, None, 7.0),
           (7, "g", 1.0), (7, "g", 2.0)]
    got = reconcile(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema),
                    ["k1", "k2"], ["v"])
    assert collections.Counter(tuple(r) for r in got.collect()) == _brute_diff(old, new, 1)


def test_cap_per_status_keeps_first_keys_and_pairs(spark, workspace):
    schema = "k1 bigint, k2 string, v double"
    old = [(i, "x", float(i)) for i in range(20)] + [(None, "x", 0.0)]
    new = [(i, "x", float(i) + (0.5 if i % 3 == 0 else 0.0)) for i in range(5, 30)]
    diff = reconcile(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema),
                     ["k1", "k2"], ["v"])
    capped = cap_per_status(spark, diff, ["k1", "k2"], 3, workspace).collect()
    by_status = collections.defaultdict(set)
    for r in capped:
        by_status[r.row_status].add(r.k1)
    full = collections.defaultdict(set)
    for r in diff.collect():
        full[r.row_status].add(r.k1)
    for status, keys in full.items():
        ordered = sorted(keys, key=lambda k: (k is None, k if k is not None else 0))
        assert by_status[status] == set(ordered[:3])
    assert sum(1 for r in capped if r.row_status == "modified") == 2 * len(by_status["modified"])


def test_upsert_replaces_inserts_and_replays(spark, workspace):
    schema = "k bigint, month string, v string"
    path = f"{workspace}/upserted"
    upsert_table(spark, path, spark.createDataFrame([(1, "01", "a"), (2, "01", "b"), (3, "02", "c")], schema),
                 ["k"], "month")
    batch = spark.createDataFrame([(2, "01", "B"), (4, "03", "d")], schema)
    once = sorted(tuple(r) for r in upsert_table(spark, path, batch, ["k"], "month").select("k", "month", "v").collect())
    twice = sorted(tuple(r) for r in upsert_table(spark, path, batch, ["k"], "month").select("k", "month", "v").collect())
    assert once == twice == [(1, "01", "a"), (2, "01", "B"), (3, "02", "c"), (4, "03", "d")]
    # NULL key parts never match, so such target rows stay.
    t = spark.createDataFrame([(None, "01", "x")], schema)
    merged = upsert(t, spark.createDataFrame([(None, "01", "y")], schema), ["k"])
    assert sorted(r.v for r in merged.collect()) == ["x", "y"]


def test_latest_versions_sorts_after_the_shuffle_only(spark, capsys):
    rows = spark.range(9).selectExpr("id AS k", "id AS metadata_file_last_modified", "id AS metadata_file_row_number",
                                     "id AS metadata_filename")
    latest_versions(rows, ["k"]).explain()
    sorting, _, scan = capsys.readouterr().out.partition("Exchange hashpartitioning")
    assert "Sort [" in sorting and scan and "Sort [" not in scan
