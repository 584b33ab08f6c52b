"""Data assertions with planted faults, published releases, and how written files divide their rows."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import jobs
from tripmart.operators.publish import Contract, publish, published
from tripmart.operators.quality import ContractError
from tripmart.operators.tables import write_clustered
from tripmart.plans import checks
from tripmart.session import new_workspace


def planted(check: checks.Check, names: list[str], n: int) -> list[tuple]:
    """Rows that break this check alone; values count up from n."""
    row = {c: n + i for i, c in enumerate(names)} | dict.fromkeys({"gender", "city_findname"} & set(names))
    if check.test == "not_null":
        return [tuple((row | {check.columns[0]: None}).values())]
    if check.test == "positive":
        return [tuple((row | {check.columns[0]: 0}).values())]
    if check.test == "accepted_values":
        return [tuple((row | {check.columns[0]: 7}).values())]
    return [tuple(row.values())] * 3


def test_every_assertion_finds_its_fault(spark):
    clean, faulty = {}, {}
    for name in {c.relation for c in checks.DATA_TESTS}:
        own = [c for c in checks.DATA_TESTS if c.relation == name]
        columns = list(dict.fromkeys(x for c in own for x in c.columns))
        schema = T.StructType([T.StructField(c, T.StringType() if c == "city_findname" else T.LongType()) for c in columns])
        good = [tuple(None if c in {"gender", "city_findname"} else 1000 * k + i for i, c in enumerate(columns)) for k in (1, 2)]
        clean[name] = spark.createDataFrame(good, schema)
        bad = good + [r for k, c in enumerate(own, 3) for r in planted(c, columns, 1000 * k)]
        faulty[name] = spark.createDataFrame([tuple(str(v) if c == "city_findname" and v else v for c, v in zip(columns, r)) for r in bad], schema)
    passed = checks.run_data_tests(clean).collect()
    assert len(passed) == len(checks.DATA_TESTS) == 23
    assert {(r.failures, r.status) for r in passed} == {(0, "pass")}
    failed = collections.Counter({(r.relation, r.test, r.columns): r.failures for r in checks.run_data_tests(faulty).collect()})
    # Repeated keys count once, however often they occur.
    assert failed == {(c.relation, c.test, c.columns_text): 1 for c in checks.DATA_TESTS}


SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("flag", T.StringType())])


@pytest.mark.parametrize("broken", ["1L AS id", "1L AS id, 'Y' AS flag, 2 AS more", "1 AS id, 'Y' AS flag", "1L AS id, 'YY' AS flag"])
def test_breach_keeps_the_whole_release_back(spark, broken):
    root, contract = new_workspace(spark, "release"), Contract(SCHEMA, {"flag": 1})
    good = spark.sql("SELECT 'N' AS flag, 1L AS id")
    assert published(spark, root, "a", contract) is None
    publish(spark, {"a": (good, contract), "b": (good, contract)}, root)
    with pytest.raises(ContractError):
        publish(spark, {"a": (spark.sql("SELECT 2L AS id, 'Y' AS flag"), contract), "b": (spark.sql(f"SELECT {broken}"), contract)}, root)
    assert [tuple(published(spark, root, t, contract).first()) for t in "ab"] == [(1, "N")] * 2
    publish(spark, {"a": (spark.sql("SELECT 3L AS id, CAST(NULL AS STRING) AS flag"), contract)}, root)
    assert [tuple(published(spark, root, t, contract).first()) for t in "ab"] == [(3, None), (1, "N")]


def test_published_marts(spark, data_dir):
    rows = {(r.mart, r.column_name): r for r in jobs.publish_marts(spark, f"{data_dir}/odd").collect()}
    dim, fact = jobs.dim_weather(spark, f"{data_dir}/odd"), jobs.fact_trips(spark, f"{data_dir}/odd")
    assert len(rows) == 6 + len(dim.columns) + len(fact.columns)
    assert tuple(rows["dim_date", "month_name"])[1:] == (5, "month_name", "string", None, 1461, 0, 3)
    assert tuple(rows["dim_weather", "scd_current_flag"])[3:] == ("string", 1, dim.count(), 0, 1)
    assert rows["fact_trips", "scd_dim_weather_id"].null_count == fact.where("scd_dim_weather_id IS NULL").count()
    assert rows["fact_trips", "trip_count"].longest is None


def test_clustered_files_cover_separate_ranges(spark):
    path = f"{new_workspace(spark, 'clustered')}/t"
    write_clustered(spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(10**6)).alias("t"), "id"), path, ["t", "id"], 5)
    ranges = sorted(tuple(r) for r in spark.read.parquet(path).groupBy(F.input_file_name().alias("f")).agg(
        F.min("t").alias("a"), F.max("t").alias("b")).select("a", "b").collect())
    assert len(ranges) == 5 and all(b <= c for (_, b), (c, _) in zip(ranges, ranges[1:]))
