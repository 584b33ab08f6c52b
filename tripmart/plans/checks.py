"""Checks on raw and modelled tables: the project's 23 data assertions, row
quarantines with reasons, repeated keys, weather corrections and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.quality import Check, check_results, freshness, union_all
from tripmart.plans.marts import FACT_GRAIN
from tripmart.sources.tables import TRIP_SOURCE_COLUMNS
from tripmart.sources.weather_json import READING_COLUMNS, parse_doc, reading_columns

ACCEPTED_GENDERS = ("0", "1", "2")
ACCEPTED_FINDNAMES = ("NEW YORK",)

# The project's data assertions: relation, test, columns, accepted values.
DATA_TESTS = [
    Check("bike_trips", "positive", ("tripduration",)),
    Check("stage_trips", "unique_combination", ("bike_id", "start_time")),
    Check("stage_trips", "not_null", ("bike_id",)),
    Check("stage_trips", "not_null", ("start_time",)),
    Check("stage_trips", "not_null", ("trip_duration",)),
    Check("stage_trips", "positive", ("start_station_latitude",)),
    Check("stage_trips", "accepted_values", ("gender",), ACCEPTED_GENDERS),
    Check("stage_weather", "not_null", ("time_readable",)),
    Check("stage_weather", "unique", ("time_readable",)),
    Check("stage_weather", "accepted_values", ("city_findname",), ACCEPTED_FINDNAMES),
    Check("conform_weather", "not_null", ("time_readable",)),
    Check("conform_weather", "unique", ("time_readable",)),
    Check("trip_features", "unique_combination", ("bike_id", "start_time")),
    Check("trip_features", "not_null", ("bike_id",)),
    Check("trip_features", "not_null", ("start_time",)),
    Check("enrich_trips", "unique_combination", ("bike_id", "start_time")),
    Check("enrich_trips", "not_null", ("bike_id",)),
    Check("enrich_trips", "not_null", ("start_time",)),
    Check("dim_date", "not_null", ("dim_date_id",)),
    Check("dim_date", "unique", ("dim_date_id",)),
    Check("dim_weather", "not_null", ("scd_dim_weather_id",)),
    Check("dim_weather", "unique", ("scd_dim_weather_id",)),
    Check("fact_trips", "unique_combination", tuple(FACT_GRAIN)),
]


def run_data_tests(relations: dict[str, DataFrame]) -> DataFrame:
    """One summary row per assertion over the given relations."""
    by_relation = {name: [c for c in DATA_TESTS if c.relation == name] for name in dict.fromkeys(c.relation for c in DATA_TESTS)}
    return union_all([check_results(relations[name], checks) for name, checks in by_relation.items()])


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


# Row-level rules for raw trips, in reporting order.
def trip_row_rules() -> list[tuple[str, Column]]:
    d, lat, g = F.col("tripduration"), F.col("start_station_latitude"), F.col("gender")
    return [
        ("duration_missing", d.isNull()),
        ("duration_not_positive", d <= 0),
        ("bike_missing", F.col("bikeid").isNull()),
        ("start_missing", F.col("starttime").isNull()),
        ("start_latitude_missing", lat.isNull()),
        ("start_latitude_not_positive", lat <= 0),
        ("gender_not_accepted", g.isNotNull() & ~g.isin(0, 1, 2)),
    ]


def with_trip_reasons(raw_trips: DataFrame) -> DataFrame:
    """Raw trips plus the list of rules each breaks (empty when clean)."""
    return raw_trips.withColumn("reasons", _reasons(trip_row_rules()))


def with_weather_reasons(raw_docs: DataFrame) -> DataFrame:
    """Raw documents plus the rules each breaks; a non-object document gets
    'not_json' alone."""
    parsed = raw_docs.withColumn("_doc", parse_doc("data"))
    # As the only element of an array, the text cannot hide anything after the object.
    alone = F.json_array_length(F.concat(F.lit("["), "data", F.lit("]")))
    is_object = F.json_object_keys("data").isNotNull() & F.coalesce(alone == 1, F.lit(False))
    doc = F.col("_doc")
    weather_size = F.coalesce(F.size(doc["weather"]), F.lit(0))
    humidity = doc["main"]["humidity"]
    findname = doc["city"]["findname"]
    other = _reasons([
        ("time_missing", doc["time"].isNull()),
        ("findname_not_accepted", findname.isNotNull() & (findname != F.lit(ACCEPTED_FINDNAMES[0]))),
        ("weather_empty", weather_size <= 0),
        ("humidity_fractional", humidity.isNotNull() & (humidity != F.floor(humidity))),
    ])
    reasons = F.when(~is_object, F.array(F.lit("not_json"))).otherwise(other)
    return parsed.withColumn("reasons", reasons).drop("_doc")


def duplicate_trip_keys(raw_trips: DataFrame) -> DataFrame:
    """Trip keys on more than one raw row, with rows, files and distinct versions."""
    versions = F.struct(*TRIP_SOURCE_COLUMNS)
    return (raw_trips.groupBy("bikeid", "starttime")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("metadata_filename").alias("files"),
                 F.countDistinct(versions).alias("versions"))
            .where(F.col("rows") > 1))


def weather_corrections(raw_docs: DataFrame) -> DataFrame:
    """Observation times delivered in more than one distinct document."""
    lineage = ["metadata_filename", "metadata_file_row_number", "metadata_file_last_modified"]
    docs = raw_docs.dropDuplicates(lineage)
    parsed = docs.select(*lineage, parse_doc("data").alias("_doc"))
    readings = parsed.select(*lineage, *reading_columns(F.col("_doc"))).where(F.col("time_readable").isNotNull())
    fields = F.struct(*[c for c in READING_COLUMNS if c != "time_readable"])
    return (readings.groupBy("time_readable")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.countDistinct("metadata_filename").alias("files"),
                 F.min("metadata_file_last_modified").alias("first_loaded_at"),
                 F.max("metadata_file_last_modified").alias("last_loaded_at"),
                 (F.countDistinct(fields) > 1).alias("readings_differ"),
                 F.countDistinct("city_name").alias("cities"))
            .where(F.col("documents") > 1))


def source_freshness(raw_trips: DataFrame, raw_docs: DataFrame, as_of: dt.datetime) -> DataFrame:
    return union_all([
        freshness(raw_trips, "trips", "metadata_file_last_modified", as_of),
        freshness(raw_docs, "weather", "metadata_file_last_modified", as_of),
    ])


def split_quarantine(b, with_reasons: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Write rows that break a rule (non-empty ``reasons``) and clean rows to
    separate tables of the build's workspace, from one written copy, and
    return both read back."""
    flagged = b.materialize(f"{name}_checked", with_reasons)
    bad = F.size("reasons") > 0
    quarantined = b.materialize(f"{name}_quarantine", flagged.where(bad))
    clean = b.materialize(f"{name}_clean", flagged.where(~bad).drop("reasons"))
    return quarantined, clean
