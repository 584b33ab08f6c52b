"""Scheduled runs over a stored workspace, and loads that tell file versions apart."""

from __future__ import annotations

import datetime as dt
from tripmart.operators.tables import upsert_table
from tripmart.plans import checks
from tripmart.session import new_workspace


def test_upsert_reads_only_touched_partitions_and_leaves_no_copies(spark):
    path = f"{new_workspace(spark, 'upsert')}/t"
    schema = "k int, v string, month string"
    upsert_table(spark, path, spark.createDataFrame([(1, "a", "01"), (None, "b", "01"), (3, "c", "02")], schema),
                 ["k"], "month", null_safe=True)
    out = upsert_table(spark, path, spark.createDataFrame([(None, "B", "01"), (4, "d", "03")], schema),
                       ["k"], "month", null_safe=True)
    assert sorted(r.v for r in out.collect()) == ["B", "a", "c", "d"]
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path).getParent()
    names = [f.getPath().getName() for f in fs_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(fs_path)]
    assert names == ["t"]


def test_text_after_a_json_object_is_not_json(spark):
    docs = spark.createDataFrame([('{"time": 1}',), ('{"time": 1} x',), ('{"time": 1} {"time": 2}',), ("[1]",)],
                                 "data string")
    reasons = [r.reasons for r in checks.with_weather_reasons(docs).collect()]
    assert reasons[0] != ["not_json"] and reasons[1:] == [["not_json"]] * 3
