"""Each job against a plain SQL statement of its result, run by DuckDB over the
same raw tables. The statements spell each rule out literally (replayed
weather deliveries, an all-pairs band join, NOT EXISTS for misses), so a match
checks the Spark rewrites. Rows compare as multisets; doubles to 9 significant
digits, since equivalent haversine arrangements differ in the last bits."""

from __future__ import annotations

import pytest

from compare import diff_report, duckdb_connection, duckdb_rows, spark_rows
from tripmart import jobs
from tripmart.plans import reference_sql as sql

PAIRS = [
    ("stage_trips", sql.STAGED_TRIPS),
    ("stage_weather", sql.STAGED_WEATHER),
    ("snapshot_weather", sql.WEATHER_HISTORY),
    ("conform_weather", sql.CONFORMED_WEATHER),
    ("dim_weather", sql.DIM_WEATHER),
    ("trip_features", sql.TRIP_FEATURES),
    ("enrich_trips", sql.ENRICHED_TRIPS),
    ("enrich_trips_nearest", sql.ENRICHED_TRIPS_NEAREST),
    ("match_tier_counts", sql.MATCH_TIER_COUNTS),
    ("fact_trips", sql.FACT_TRIPS),
    ("fact_trips_contiguous", sql.FACT_TRIPS_CONTIGUOUS),
    ("trips_by_rider_group", sql.TRIPS_BY_RIDER_GROUP),
    ("daily_trip_totals", sql.DAILY_TRIP_TOTALS),
    ("trips_by_weather", sql.TRIPS_BY_WEATHER),
    ("duplicate_trip_keys", sql.DUPLICATE_TRIP_KEYS),
    ("weather_corrections", sql.WEATHER_CORRECTIONS),
    ("source_freshness", sql.SOURCE_FRESHNESS),
    ("invalid_trip_rows", sql.INVALID_TRIP_ROWS),
    ("weather_doc_checks", sql.WEATHER_DOC_CHECKS),
    ("unloaded_files", sql.UNLOADED_FILES),
    ("reconcile_trip_deliveries", sql.RECONCILE_TRIP_DELIVERIES),
    ("audit_trips", sql.AUDIT_TRIPS),
    ("audit_sample_limit", sql.AUDIT_SAMPLE_LIMIT),
    ("high_watermark", sql.HIGH_WATERMARK),
    ("resume_after_stop", sql.ENRICHED_TRIPS),
    ("latest_trip_versions", sql.LATEST_TRIP_VERSIONS),
    ("stage_weather_newest_file", sql.STAGED_WEATHER_NEWEST_FILE),
    ("weather_as_of", sql.WEATHER_AS_OF),
    ("dim_weather_current", sql.DIM_WEATHER_CURRENT),
    ("dim_weather_exact", sql.DIM_WEATHER_EXACT),
    ("upsert_rows", sql.UPSERTED_WEATHER),
    ("station_history", sql.STATION_HISTORY),
    ("trip_report", sql.TRIP_REPORT),
    ("station_balance", sql.STATION_BALANCE),
    ("bike_relocations", sql.BIKE_RELOCATIONS),
    ("trip_weather_by_site", sql.TRIP_WEATHER_BY_SITE),
    ("weather_effect_on_trips", sql.WEATHER_EFFECT_ON_TRIPS),
    ("snapshot_trips", sql.TRIP_HISTORY_FIRST_RUN),
    ("snapshot_trips_next_run", sql.TRIP_HISTORY_TWO_RUNS),
    ("trip_history_as_of", sql.TRIP_HISTORY_AS_OF),
]


# Every statement runs on the small table set with NULLs, repeated rows and
# repeated keys; the main chain also runs on the smallest regular set.
CASES = [("odd", job, statement) for job, statement in PAIRS] + [
    ("sf0.001", job, statement) for job, statement in PAIRS
    if job in {"stage_trips", "dim_weather", "enrich_trips", "fact_trips", "audit_trips",
               "reconcile_trip_deliveries", "station_history"}]


@pytest.mark.parametrize("table_set,job,statement", CASES, ids=[f"{c[1]}-{c[0]}" for c in CASES])
def test_job_matches_sql(spark, data_dir, table_set, job, statement):
    folder = f"{data_dir}/{table_set}"
    con = duckdb_connection(folder)
    cols, expected = duckdb_rows(con, statement)
    df = getattr(jobs, job)(spark, folder)
    assert df.columns == cols
    actual = spark_rows(df)
    assert actual == expected, diff_report(expected, actual)
