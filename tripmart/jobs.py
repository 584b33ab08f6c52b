"""Runnable jobs: each takes a session and the folder of raw tables and returns
its result as a DataFrame. Jobs that publish a table write it below a fresh
workspace in the session's checkpoint folder and return what they wrote.

The parameters below are the ones a scheduled build of the loaded span uses:
first-run watermark and a window covering every trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import ntz
from tripmart.operators import history as hist_ops
from tripmart.operators.dedup import latest_versions
from tripmart.operators import watermark as cursor
from tripmart.operators.publish import column_profile
from tripmart.operators.quality import union_all
from tripmart.operators.tables import upsert, write_table
from tripmart.plans import dimensions as dims
from tripmart.operators import reconcile as recon
from tripmart.plans import checks, loading, marts, repairs, runs, staging, stations, weather_reports, weather_store
from tripmart.plans.build import Build, RunParameters
from tripmart.sources.tables import TRIP_SOURCE_COLUMNS

FULL_RUN = RunParameters()
# Two consecutive runs for the history jobs: a first year, then the next one
# starting at the first run's newest trip.
FIRST_WINDOW_DAYS = 365
SECOND_WINDOW_DAYS = 365
# Delivery time at which the history jobs are read back.
AS_OF = dt.datetime(2018, 1, 1, 0, 0, 0)
# Delivery cutoff splitting raw weather into a target and a later batch.
UPSERT_CUTOFF = dt.datetime(2018, 1, 1, 0, 0, 0)
# Delivery cutoff of the raw-trip reconciliation.
RECONCILE_CUTOFF = dt.datetime(2019, 12, 31, 0, 0, 0)
# Delivery cutoff behind which trips and weather documents count as late.
REPAIR_CUTOFF = dt.datetime(2019, 12, 31, 0, 0, 0)
# Moment the freshness of the raw sources is judged at.
FRESHNESS_AS_OF = dt.datetime(2020, 2, 1, 0, 0, 0)
# Keys per status kept by the capped audit.
AUDIT_SAMPLE_LIMIT = 10_000_000
# Attributes the dashboard report groups by.
REPORT_BY = ["year", "quarter", "weather_main", "period_of_day", "user_type"]


# -- staging ----------------------------------------------------------------
def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One extraction window of raw trips with a valid start latitude."""
    return Build(spark, folder).staged_trips(FULL_RUN)


def stage_weather(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per observation time, upserted into the staged weather table."""
    return Build(spark, folder).staged_weather()


def stage_weather_newest_file(spark: SparkSession, folder: str) -> DataFrame:
    """Staged weather where the most recently modified file wins."""
    return staging.stage_weather(Build(spark, folder).raw("weather_docs"), winner="newest_file")


def upsert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Weather staged up to a delivery cutoff, merged with what was delivered after it."""
    b = Build(spark, folder)
    docs = b.raw("weather_docs")
    cutoff = ntz(UPSERT_CUTOFF)
    target = staging.stage_weather(docs.where(F.col("metadata_file_last_modified") <= cutoff))
    batch = staging.stage_weather(docs.where(F.col("metadata_file_last_modified") > cutoff))
    target_path = b.path("staged_weather_target")
    write_table(target, target_path)
    merged = upsert(spark.read.parquet(target_path), batch, ["time_readable"])
    merged_path = b.path("staged_weather")
    write_table(merged, merged_path)
    return spark.read.parquet(merged_path)


# -- histories and dimensions -------------------------------------------------
def snapshot_trips(spark: SparkSession, folder: str) -> DataFrame:
    """First run of the trip history: every staged trip is an open version."""
    b = Build(spark, folder)
    return b.apply_trip_batch(b.staged_trips(FULL_RUN)).select(*staging.STAGED_TRIP_COLUMNS,
                                                               *hist_ops.HISTORY_COLUMNS)


def _two_trip_runs(b: Build) -> DataFrame:
    first = RunParameters(staging.FIRST_RUN_WATERMARK, FIRST_WINDOW_DAYS)
    history = b.apply_trip_batch(b.staged_trips(first))
    second_start = cursor.high_watermark(history, "start_time", staging.FIRST_RUN_WATERMARK)
    second = RunParameters(second_start, SECOND_WINDOW_DAYS)
    return b.apply_trip_batch(b.staged_trips(second))


def snapshot_trips_next_run(spark: SparkSession, folder: str) -> DataFrame:
    """A second trip window applied to the first run's history."""
    return _two_trip_runs(Build(spark, folder)).select(*staging.STAGED_TRIP_COLUMNS,
                                                       *hist_ops.HISTORY_COLUMNS)


def trip_history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Trip versions as known at a delivery time, after two runs."""
    hist = _two_trip_runs(Build(spark, folder))
    return hist_ops.as_of(hist, ntz(AS_OF)).select(
        "bike_id", "start_time", "stop_time", "trip_duration", "start_station_id", "end_station_id",
        "user_type", "birth_year", "gender", "metadata_filename", "metadata_file_last_modified",
        "valid_from", "valid_to")


def snapshot_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather versions as successive deliveries changed the staged reading."""
    return Build(spark, folder).weather_history()


def weather_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Weather readings as the history knew them at a delivery time."""
    hist = Build(spark, folder).weather_history()
    from tripmart.sources.weather_json import READING_COLUMNS
    return hist_ops.as_of(hist, ntz(AS_OF)).select(*READING_COLUMNS, "updated_at")


def conform_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather version with Celsius and a capitalised description."""
    return Build(spark, folder).conformed_weather()


def dim_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Published type 2 weather dimension (island grouping)."""
    return Build(spark, folder).dim_weather()


def dim_weather_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 weather dimension where every change starts a new row."""
    return Build(spark, folder).dim_weather(runs="exact")


def dim_weather_current(spark: SparkSession, folder: str) -> DataFrame:
    """The weather version in force now, one per observation time."""
    dim = Build(spark, folder).dim_weather()
    return dims.current_rows(dim).drop("scd_valid_to", "scd_current_flag")


def write_clustered_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The weather dimension as written, range-clustered by time, latitude, longitude."""
    return Build(spark, folder).dim_weather()


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of station names and coordinates as trips recorded them."""
    return dims.station_history(Build(spark, folder).raw("bike_trips"))


# -- features, enrichment, fact ------------------------------------------------
def _first_run_features(b: Build) -> DataFrame:
    b.apply_trip_batch(b.staged_trips(FULL_RUN))
    return b.materialize("trip_features", b.features(FULL_RUN))


def trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Trip features and weather-match bounds for one window."""
    return _first_run_features(Build(spark, folder)).select(*marts.FEATURE_COLUMNS)


def trip_weather_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every first-tier weather candidate of every trip version."""
    b = Build(spark, folder)
    return marts.weather_candidates(_first_run_features(b), b.dim_weather())


def trip_weather_candidates_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The first-tier candidates with the range condition joined as stated (a
    nested loop over all pairs), for comparison with the binned plan."""
    b = Build(spark, folder)
    return marts.weather_candidates(_first_run_features(b), b.dim_weather(), method="literal")


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip with its date key and the earliest matching weather."""
    return Build(spark, folder).first_run(FULL_RUN)


def enrich_trips_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip with the weather closest in time."""
    return Build(spark, folder).first_run(FULL_RUN, pick="nearest")


def match_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip day: versions matched in the band, only on the same day, or not at all."""
    b = Build(spark, folder)
    return marts.tier_counts(_first_run_features(b), b.dim_weather())


def _fact(b: Build, contiguous: bool = False) -> DataFrame:
    return b.fact(b.first_run(FULL_RUN), contiguous=contiguous)


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate trip fact over all enriched trips."""
    return _fact(Build(spark, folder))


def fact_trips_contiguous(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate fact with gap-free distance bands."""
    return _fact(Build(spark, folder), contiguous=True)


def daily_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and kilometres per calendar day, trips outside the calendar included."""
    b = Build(spark, folder)
    return marts.daily_trip_totals(_fact(b), b.dim_date())


def trips_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and kilometres by main weather condition and period of day."""
    b = Build(spark, folder)
    return marts.trips_by_weather(_fact(b), b.dim_weather())


def trips_by_rider_group(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and kilometres by user type, age band and gender."""
    return marts.trips_by_rider_group(_fact(Build(spark, folder)))


def trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard totals by calendar, weather and rider attributes."""
    b = Build(spark, folder)
    return marts.trip_report(_fact(b), b.dim_date(), b.dim_weather(), REPORT_BY)


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the marts for the dashboard; returns what each of their columns holds."""
    b = Build(spark, folder)
    released = b.publish(b.first_run(FULL_RUN))
    return union_all([column_profile(df, marts.CONTRACTS[name], name) for name, df in released.items()])


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The load cursor after a first run: newest start time in the enriched
    table, or the first-run default. Read as one aggregate; nothing is written."""
    b = Build(spark, folder)
    enriched = b.first_run(FULL_RUN)
    return enriched.agg(F.coalesce(F.max("start_time"), ntz(staging.FIRST_RUN_WATERMARK))
                        .alias("watermark"))


def latest_trip_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip key, the version delivered last."""
    return latest_versions(Build(spark, folder).raw("bike_trips"), ["bikeid", "starttime"])


def station_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly departures and arrivals of each station with its running balance."""
    return stations.station_balance(latest_trip_versions(spark, folder))


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes that were moved to another station without a trip."""
    return stations.bike_relocations(latest_trip_versions(spark, folder))


def trip_weather_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with the weather measured nearest to its start station, landed files included."""
    b = Build(spark, folder)
    docs = b.raw("weather_docs")
    landed = loading.ingest_weather_lines(spark, b.raw("weather_json_lines"), b.path("weather_docs_loaded"), loaded=docs)
    return weather_reports.trip_weather_by_site(latest_trip_versions(spark, folder), docs.unionByName(landed))


def weather_effect_on_trips(spark: SparkSession, folder: str) -> DataFrame:
    """How each kind of weather raises or lowers ridership."""
    return weather_reports.weather_effect_on_trips(latest_trip_versions(spark, folder), dim_weather_current(spark, folder))


# -- checks ---------------------------------------------------------------------
def data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The project's 23 data assertions over raw, staged, intermediate and mart tables."""
    b = Build(spark, folder)
    staged = b.staged_trips(FULL_RUN)
    enriched = b.first_run(FULL_RUN)
    relations = {
        "bike_trips": b.raw("bike_trips"),
        "stage_trips": staged,
        "stage_weather": b.staged_weather(),
        "conform_weather": b.conformed_weather(),
        "trip_features": b.features(FULL_RUN),
        "enrich_trips": enriched,
        "dim_date": b.dim_date(),
        "dim_weather": b.dim_weather(),
        "fact_trips": b.fact(enriched),
    }
    return b.materialize("data_tests", checks.run_data_tests(relations))


def invalid_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips breaking a row-level rule, written apart from the clean rows."""
    b = Build(spark, folder)
    quarantined, _ = checks.split_quarantine(b, checks.with_trip_reasons(b.raw("bike_trips")), "bike_trips")
    return quarantined


def weather_doc_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw weather documents that staging drops or that break the weather
    assertions, written apart from the clean ones."""
    b = Build(spark, folder)
    quarantined, _ = checks.split_quarantine(b, checks.with_weather_reasons(b.raw("weather_docs")),
                                             "weather_docs")
    return quarantined


def duplicate_trip_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys on more than one raw row, with rows, files and versions."""
    return checks.duplicate_trip_keys(Build(spark, folder).raw("bike_trips"))


def weather_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Observation times delivered in more than one document."""
    return checks.weather_corrections(Build(spark, folder).raw("weather_docs"))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness of the raw trip and weather tables at a fixed moment."""
    b = Build(spark, folder)
    return checks.source_freshness(b.raw("bike_trips"), b.raw("weather_docs"), FRESHNESS_AS_OF)


# -- audit and reconciliation -----------------------------------------------------
def _trip_audit(b: Build) -> DataFrame:
    enriched = b.first_run(FULL_RUN)
    return recon.trip_audit(b.raw("bike_trips"), enriched)


def audit_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trips against raw trips up to the watermark, by trip key."""
    return _trip_audit(Build(spark, folder)).orderBy(F.col("start_time").asc_nulls_last())


def audit_sample_limit(spark: SparkSession, folder: str) -> DataFrame:
    """The trip audit capped to a number of keys per status."""
    b = Build(spark, folder)
    diff = b.materialize("trip_audit", _trip_audit(b))
    return recon.cap_per_status(spark, diff, ["bike_id", "start_time"], AUDIT_SAMPLE_LIMIT, b.root)


def reconcile_trip_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips as delivered up to a cutoff against all deliveries."""
    raw = Build(spark, folder).raw("bike_trips")
    old = raw.where(F.col("metadata_file_last_modified") <= ntz(RECONCILE_CUTOFF))
    keys = ["bikeid", "starttime"]
    cols = [c for c in TRIP_SOURCE_COLUMNS if c not in keys]
    return recon.reconcile(old, raw, keys, cols, keep_identical=True)


# -- loading ----------------------------------------------------------------------
def unloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed data files not loaded in their current version."""
    b = Build(spark, folder)
    return loading.unloaded_files(b.raw("landed_files"), b.raw("bike_trips"), b.raw("weather_docs"))


def trip_csv_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trip CSV lines that would make a load fail."""
    return loading.trip_csv_line_errors(Build(spark, folder).raw("trip_csv_lines"))


def ingest_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed trip files not yet loaded; returns the appended rows."""
    b = Build(spark, folder)
    return loading.ingest_trip_lines(spark, b.raw("trip_csv_lines"), b.path("bike_trips_loaded"),
                                     loaded=b.raw("bike_trips"))


def ingest_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed weather files not yet loaded; returns the appended documents."""
    b = Build(spark, folder)
    return loading.ingest_weather_lines(spark, b.raw("weather_json_lines"), b.path("weather_docs_loaded"),
                                        loaded=b.raw("weather_docs"))


# -- scheduled runs ---------------------------------------------------------------
# Window of the scheduled runs, in days.
RUN_WINDOW_DAYS = 365


def incremental_trip_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run from an empty state."""
    b = Build(spark, folder)
    return runs.report_frame(spark, [runs.incremental_run(b, RUN_WINDOW_DAYS)])


def incremental_weather_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled weather run over the landed files; returns the weather dimension after it."""
    b = Build(spark, folder)
    return weather_store.weather_run(b, b.raw("weather_json_lines"))


def backfill_until_stall(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled runs from an empty state until the watermark stops moving."""
    b = Build(spark, folder)
    return runs.report_frame(spark, runs.backfill_until_stall(b, RUN_WINDOW_DAYS), numbered=True)


def repair_enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips delivered or corrected after a cutoff, brought into the enriched trips of the time before it."""
    b = Build(spark, folder)
    raw, delivered = b.raw("bike_trips"), F.col("metadata_file_last_modified")
    b.apply_trip_batch(staging.stage_trips(raw.where(delivered <= ntz(REPAIR_CUTOFF)), FULL_RUN.watermark, FULL_RUN.window_days))
    b.upsert_enriched(b.enrich(b.features(FULL_RUN)))
    changes = repairs.repair_late_trips(b, raw.where(delivered > ntz(REPAIR_CUTOFF)))
    return changes.select("now.bike_id", "now.start_time", "change", *[f"now.{c}" for c in (
        "stop_time", "trip_duration_seconds", "end_station_id", "trip_distance_meters", "dim_date_id_trip",
        "scd_dim_weather_id")])


def repair_trip_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather delivered after a cutoff, given to the trips that were enriched before it."""
    b = Build(spark, folder)
    docs, delivered = b.raw("weather_docs"), F.col("metadata_file_last_modified")
    weather_store.open_store(b, docs.where(delivered <= ntz(REPAIR_CUTOFF)))
    b.first_run(FULL_RUN)
    changes = repairs.repair_late_weather(b, docs.where(delivered > ntz(REPAIR_CUTOFF)))
    return changes.select("now.bike_id", "now.start_time", "now.stop_time",
                          F.col("before.scd_dim_weather_id").alias("old_scd_dim_weather_id"),
                          "now.scd_dim_weather_id", "now.trip_weather_time_diff")


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped after the trip history and rerun with its watermark."""
    return runs.resume_after_stop(Build(spark, folder), FULL_RUN.window_days)


def full_build(spark: SparkSession, folder: str) -> DataFrame:
    """The whole scheduled build in dependency order; returns the assertion results."""
    b = Build(spark, folder)
    loading.ingest_trip_lines(spark, b.raw("trip_csv_lines"), b.path("bike_trips_loaded"),
                              loaded=b.raw("bike_trips"))
    b.add_raw_trips(b.path("bike_trips_loaded"))
    runs.incremental_run(b, FULL_RUN.window_days)
    return b.table("data_tests")
