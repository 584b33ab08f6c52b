"""Staging models: one window of raw trips, and one flat row per weather time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import geo_point, ntz, wkt_point
from tripmart.operators.dedup import first_per_key
from tripmart.sources.weather_json import READING_COLUMNS, with_readings

# Watermark of the very first run: trips before it are never loaded.
FIRST_RUN_WATERMARK = dt.datetime(2016, 7, 1, 0, 0, 2)

TRIP_RENAMES = {
    "bikeid": "bike_id",
    "starttime": "start_time",
    "stoptime": "stop_time",
    "tripduration": "trip_duration",
    "usertype": "user_type",
}

STAGED_TRIP_COLUMNS = [
    "bike_id", "start_time", "stop_time", "trip_duration",
    "start_station_id", "start_station_name", "start_station_latitude", "start_station_longitude",
    "start_location", "start_location_geography",
    "end_station_id", "end_station_name", "end_station_latitude", "end_station_longitude",
    "end_location", "end_location_geography",
    "user_type", "birth_year", "gender",
    "metadata_filename", "metadata_file_row_number", "metadata_file_last_modified",
    "start_time_year_month",
]

STAGED_WEATHER_COLUMNS = READING_COLUMNS + [
    "city_location", "city_location_geography",
    "metadata_filename", "metadata_file_row_number", "metadata_file_last_modified",
]



def extract_window(df: DataFrame, col: str, watermark: dt.datetime, days: int) -> DataFrame:
    """Rows with watermark <= col <= watermark + days. Both bounds are literals,
    so the predicate reaches the Parquet scan."""
    lo = watermark
    hi = watermark + dt.timedelta(days=days)
    return df.where(F.col(col).between(ntz(lo), ntz(hi)))


def stage_trips(raw: DataFrame, watermark: dt.datetime, days: int) -> DataFrame:
    """One extraction window of raw trips with a valid start latitude.

    Repeated rows and repeated keys stay; text is not trimmed.
    """
    valid = extract_window(raw.where(F.col("start_station_latitude") > 0), "starttime", watermark, days)
    renamed = valid.withColumnsRenamed(TRIP_RENAMES)
    return renamed.select(
        "bike_id", "start_time", "stop_time", "trip_duration",
        "start_station_id", "start_station_name", "start_station_latitude", "start_station_longitude",
        wkt_point("start_station_longitude", "start_station_latitude").alias("start_location"),
        geo_point("start_station_longitude", "start_station_latitude").alias("start_location_geography"),
        "end_station_id", "end_station_name", "end_station_latitude", "end_station_longitude",
        wkt_point("end_station_longitude", "end_station_latitude").alias("end_location"),
        geo_point("end_station_longitude", "end_station_latitude").alias("end_location_geography"),
        "user_type", "birth_year", "gender",
        "metadata_filename", "metadata_file_row_number", "metadata_file_last_modified",
        F.date_format("start_time", "yyyyMM").alias("start_time_year_month"),
    )


# Which document wins when several carry the same observation time.
WEATHER_WINNERS = {
    # Highest row number in its file, then the lowest file name; file age and
    # city are ignored, so an older file can beat a newer correction.
    "row_number": [("metadata_file_row_number", "desc"), ("metadata_filename", "asc"),
                   ("metadata_file_last_modified", "desc")],
    # The most recently modified file, then the highest row number and lowest name.
    "newest_file": [("metadata_file_last_modified", "desc"), ("metadata_file_row_number", "desc"),
                    ("metadata_filename", "asc")],
}


def weather_winner_order(winner: str) -> list[Column]:
    """Sort order under which the first document of a time wins (NULLs last)."""
    return [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last()
            for c, d in WEATHER_WINNERS[winner]]


def weather_readings(raw_docs: DataFrame) -> DataFrame:
    """Every raw document with a time, as reading fields plus lineage."""
    parsed = with_readings(raw_docs.select(
        "data", "metadata_filename", "metadata_file_row_number", "metadata_file_last_modified"))
    return parsed.where(F.col("time_readable").isNotNull())


def stage_weather(raw_docs: DataFrame, winner: str = "row_number") -> DataFrame:
    """One flat row per observation time; documents without a time are dropped."""
    readings = weather_readings(raw_docs)
    kept = first_per_key(readings, ["time_readable"], weather_winner_order(winner))
    return kept.select(
        *READING_COLUMNS,
        wkt_point("city_longitude", "city_latitude").alias("city_location"),
        geo_point("city_longitude", "city_latitude").alias("city_location_geography"),
        "metadata_filename", "metadata_file_row_number", "metadata_file_last_modified",
    )
