"""Trip features, weather enrichment, the aggregate fact and the reports on it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import (
    age_range, clock_duration, distance_range, duration_range, gender_label, haversine_m,
    minute_diff, period_of_day, wkt_point,
)
from tripmart.operators.dedup import first_per_key
from tripmart.operators.joins import band_join, time_bin
from tripmart.operators.publish import Contract
from tripmart.plans.dimensions import DIM_DATE_CONTRACT, DIM_WEATHER_CONTRACT
from tripmart.plans.staging import extract_window

# Half-width of the first-tier match box: minutes in time and degrees on each axis.
MATCH_MINUTES = 120
MATCH_DEGREES = 0.11

FEATURE_COLUMNS = [
    "start_time_min", "start_time_max", "start_station_latitude_min", "start_station_latitude_max",
    "start_station_longitude_min", "start_station_longitude_max",
    "bike_id", "start_time", "trip_start_date", "stop_time", "trip_duration", "period_of_day",
    "trip_distance_meters", "user_type", "age", "age_range", "gender", "birth_year",
    "start_station_name", "end_station_name", "trip_duration_seconds", "start_station_id",
    "start_station_latitude", "start_station_longitude", "start_location", "end_station_id",
    "end_station_latitude", "end_station_longitude", "end_location", "updated_at",
]

ENRICHED_TYPES = {
    "bike_id": "bigint", "start_time": "timestamp_ntz", "trip_weather_time_diff": "bigint",
    "dim_date_id_trip": "string", "scd_dim_weather_id": "string", "stop_time": "timestamp_ntz",
    "trip_duration": "string", "period_of_day": "string", "trip_distance_meters": "double",
    "user_type": "string", "age": "bigint", "age_range": "string", "gender": "string", "birth_year": "bigint",
    "start_station_name": "string", "end_station_name": "string", "trip_duration_seconds": "bigint",
    "start_station_id": "bigint", "start_station_latitude": "double", "start_station_longitude": "double",
    "start_location": "string", "end_station_id": "bigint", "end_station_latitude": "double",
    "end_station_longitude": "double", "end_location": "string",
}
ENRICHED_COLUMNS = list(ENRICHED_TYPES)

FACT_GRAIN = [
    "dim_date_id_trip", "scd_dim_weather_id", "trip_duration_min_range", "period_of_day",
    "trip_distance_range", "user_type", "age_range", "gender",
]

FACT_CONTRACT = T.StructType([
    T.StructField("trip_count", T.LongType()),
    T.StructField("dim_date_id_trip", T.StringType()),
    T.StructField("scd_dim_weather_id", T.StringType()),
    T.StructField("trip_duration_min_range", T.StringType()),
    T.StructField("period_of_day", T.StringType()),
    T.StructField("trip_distance_range", T.StringType()),
    T.StructField("trip_distance_sum_km", T.DoubleType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("age_range", T.StringType()),
    T.StructField("gender", T.StringType()),
])


# The published marts: the columns dashboards rely on.
CONTRACTS = {
    "dim_date": Contract(DIM_DATE_CONTRACT),
    "dim_weather": Contract(DIM_WEATHER_CONTRACT, {"scd_current_flag": 1},
                            ("time_readable", "city_latitude", "city_longitude")),
    "fact_trips": Contract(FACT_CONTRACT),
}


def following() -> dict[str, Column]:
    """Feature columns that follow from other columns of a trip, so that they can be worked out wherever they are needed.

    Among them is the space-time box used to find the trip's weather."""
    lat, lon = F.col("start_station_latitude"), F.col("start_station_longitude")
    return {
        "start_time_min": F.timestamp_add("MINUTE", F.lit(-MATCH_MINUTES), F.col("start_time")),
        "start_time_max": F.timestamp_add("MINUTE", F.lit(MATCH_MINUTES), F.col("start_time")),
        "start_station_latitude_min": lat - F.lit(MATCH_DEGREES),
        "start_station_latitude_max": lat + F.lit(MATCH_DEGREES),
        "start_station_longitude_min": lon - F.lit(MATCH_DEGREES),
        "start_station_longitude_max": lon + F.lit(MATCH_DEGREES),
        "trip_duration": clock_duration("trip_duration_seconds"),
        "period_of_day": period_of_day("start_time"),
        "trip_distance_meters": haversine_m("start_station_latitude", "start_station_longitude",
                                            "end_station_latitude", "end_station_longitude"),
        "age_range": age_range("age"),
        "start_location": wkt_point("start_station_longitude", "start_station_latitude"),
        "end_location": wkt_point("end_station_longitude", "end_station_latitude"),
    }


def trip_features(history: DataFrame, watermark: dt.datetime, days: int) -> DataFrame:
    """All trip history versions that start in the window, with derived features
    and the space-time box used to find their weather."""
    h = extract_window(history, "start_time", watermark, days).withColumns({
        "trip_duration_seconds": F.col("trip_duration"),
        "trip_start_date": F.to_date("start_time"),
        "age": F.year("start_time").cast("bigint") - F.col("birth_year"),
        "gender": gender_label("gender")})
    return h.withColumns(following()).select(*FEATURE_COLUMNS)


def _weather_side(dim_weather: DataFrame) -> DataFrame:
    return dim_weather.select(
        "scd_dim_weather_id",
        F.col("time_readable").alias("w_time"),
        F.col("city_latitude").alias("w_lat"),
        F.col("city_longitude").alias("w_lon"),
        F.col("scd_valid_from").alias("w_valid_from"),
        F.col("scd_valid_to").alias("w_valid_to"),
    )


def _box_and_validity() -> Column:
    return (F.col("w_lat").between(F.col("start_station_latitude_min"), F.col("start_station_latitude_max"))
            & F.col("w_lon").between(F.col("start_station_longitude_min"), F.col("start_station_longitude_max"))
            & (F.col("w_valid_from") <= F.col("start_time"))
            & (F.col("start_time") <= F.col("w_valid_to")))


def first_tier(features: DataFrame, weather: DataFrame, how: str = "left", method: str = "bins") -> DataFrame:
    """Observations inside the trip's box and two-hour band whose version was
    valid at trip start; a left join keeps trips without any.

    ``method="bins"`` plans an equi-join on time bins; ``method="literal"``
    states the range condition alone, which Spark can only run as a nested
    loop over all pairs (kept to measure the binned plan against).
    """
    cond = _box_and_validity() & F.col("w_time").between(F.col("start_time_min"), F.col("start_time_max"))
    if method == "literal":
        return features.join(weather, cond, how)
    return band_join(features, weather, F.col("start_time"), "w_time", MATCH_MINUTES * 60, cond, how)


def second_tier(misses: DataFrame, weather: DataFrame) -> DataFrame:
    """The same box and validity, with the observation's calendar date equal to
    the trip's start date instead of the time band."""
    by_day = weather.withColumn("w_date", F.to_date("w_time"))
    cond = (misses["trip_start_date"] == by_day["w_date"]) & _box_and_validity()
    return misses.join(by_day, cond, "left").drop("w_date")


def weather_candidates(features: DataFrame, dim_weather: DataFrame, method: str = "bins") -> DataFrame:
    """Every first-tier (trip version, observation) pair with the signed minute difference."""
    pairs = first_tier(features, _weather_side(dim_weather), how="inner", method=method)
    return pairs.select(
        "bike_id", "start_time", "updated_at", "scd_dim_weather_id",
        F.col("w_time").alias("time_readable"),
        minute_diff("start_time", "w_time").alias("trip_weather_time_diff"))


def match_tiers(features: DataFrame, dim_weather: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(first-tier matches, first-tier misses, second-tier result with misses kept).

    A left join emits exactly one NULL row for each feature row without a
    candidate, so the misses are found without any row id or anti-join.
    """
    weather = _weather_side(dim_weather)
    tier1 = first_tier(features, weather, how="left")
    matched = tier1.where(F.col("scd_dim_weather_id").isNotNull())
    misses = tier1.where(F.col("scd_dim_weather_id").isNull()).select(*features.columns)
    tier2 = second_tier(misses, weather)
    return matched, misses, tier2


# What ranks the candidates of a trip, from their signed difference in minutes.
PICK_ORDERS = {
    # Smallest signed difference: the earliest candidate, not the nearest.
    "earliest": lambda minutes: minutes,
    # Smallest absolute difference.
    "nearest": F.abs,
}


def with_weather(features: DataFrame, dim_weather: DataFrame, pick: str = "earliest") -> DataFrame:
    """Each feature row with ``best``, its weather version from the first tier, else from the second; NULL without any.

    All readings of a time bin and of a day are one row with an array, so each trip meets one row of either and
    is not copied for each candidate."""
    weather = _weather_side(dim_weather)
    together = F.collect_list(F.struct(*weather.columns))
    around = F.explode(F.array(*[time_bin(F.col("w_time"), MATCH_MINUTES * 60) + F.lit(d) for d in (-1, 0, 1)]))
    bins = weather.withColumn("_bin", around).groupBy("_bin").agg(together.alias("_near"))
    days = weather.groupBy(F.to_date("w_time").alias("_day")).agg(together.alias("_same_day"))

    def best(readings: str, in_time: Callable[[Column], Column]) -> Column:
        def fits(w: Column) -> Column:
            return (in_time(w["w_time"]) & (w["w_valid_from"] <= F.col("start_time")) & (F.col("start_time") <= w["w_valid_to"])
                    & w["w_lat"].between(F.col("start_station_latitude_min"), F.col("start_station_latitude_max"))
                    & w["w_lon"].between(F.col("start_station_longitude_min"), F.col("start_station_longitude_max")))

        def ranked(w: Column) -> Column:
            minutes = minute_diff("start_time", w["w_time"])
            return F.struct(PICK_ORDERS[pick](minutes).alias("rank"), w["w_time"].alias("time"),
                            w["w_valid_from"].alias("valid_from"), w["scd_dim_weather_id"].alias("id"), minutes.alias("minutes"))

        return F.array_min(F.transform(F.filter(readings, fits), ranked))

    in_band = best("_near", lambda t: t.between(F.col("start_time_min"), F.col("start_time_max")))
    return (features.withColumn("_at", time_bin(F.col("start_time"), MATCH_MINUTES * 60))
            .join(bins, F.col("_at") == F.col("_bin"), "left").join(days, F.col("trip_start_date") == F.col("_day"), "left")
            .select(*features.columns, F.coalesce(in_band, best("_same_day", lambda t: F.lit(True))).alias("best")))


def dealt_by_day(features: DataFrame) -> DataFrame:
    """The features shuffled by start date, without the columns that follow from others."""
    return features.drop(*following()).repartition("trip_start_date")


def enrich_trips(features: DataFrame, dim_weather: DataFrame, dim_date: DataFrame,
                 pick: str = "earliest") -> DataFrame:
    """One row per (bike_id, start_time) with its date key and one weather version.

    Trips are shuffled once, by their day, so that the result can be written by month as it is. Weather and all
    that follows from other columns is added behind the shuffle instead of travelling in it."""
    dealt = dealt_by_day(features).withColumns(following())
    order = [F.col(f"best.{c}").asc_nulls_last() for c in ("rank", "time", "valid_from")] + [F.col("updated_at").desc_nulls_last()]
    picked = first_per_key(with_weather(dealt, dim_weather, pick), ["trip_start_date", "bike_id", "start_time"], order)
    dates = dim_date.select(F.col("dim_date_id").alias("dim_date_id_trip"), F.col("date").alias("_d"))
    dated = picked.join(dates, picked["trip_start_date"] == dates["_d"], "left")
    return dated.withColumns({
        "trip_weather_time_diff": F.col("best.minutes"), "scd_dim_weather_id": F.col("best.id")}).select(*ENRICHED_COLUMNS)


def tier_counts(features: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Per trip start date: feature rows matched in the band, only on the same day, or not at all.

    Feature rows, first-tier misses and second-tier misses are tagged and
    summed in one grouped aggregate (partial sums before the shuffle).
    """
    _, misses, tier2 = match_tiers(features, dim_weather)

    def tagged(df: DataFrame, rows: int, missed: int, unmatched: int) -> DataFrame:
        return df.select("trip_start_date", F.lit(rows).alias("_rows"),
                         F.lit(missed).alias("_missed"), F.lit(unmatched).alias("_unmatched"))

    parts = (tagged(features, 1, 0, 0)
             .unionByName(tagged(misses, 0, 1, 0))
             .unionByName(tagged(tier2.where(F.col("scd_dim_weather_id").isNull()), 0, 0, 1)))
    sums = parts.groupBy("trip_start_date").agg(
        F.sum("_rows").alias("_rows"), F.sum("_missed").alias("_missed"),
        F.sum("_unmatched").alias("_unmatched"))
    return sums.select(
        "trip_start_date",
        (F.col("_rows") - F.col("_missed")).cast("bigint").alias("first_tier"),
        (F.col("_missed") - F.col("_unmatched")).cast("bigint").alias("fallback"),
        F.col("_unmatched").cast("bigint").alias("unmatched"))


def fact_trips(enriched: DataFrame, contiguous: bool = False) -> DataFrame:
    """Trip count and kilometres per grain; NULL grain values group together."""
    banded = enriched.select(
        "dim_date_id_trip", "scd_dim_weather_id",
        duration_range("trip_duration_seconds").alias("trip_duration_min_range"),
        "period_of_day",
        distance_range("trip_distance_meters", contiguous=contiguous).alias("trip_distance_range"),
        "user_type", "age_range", "gender", F.col("trip_distance_meters").alias("_d"))
    agg = banded.groupBy(*FACT_GRAIN).agg(
        F.count("*").alias("trip_count"),
        (F.sum("_d") / F.lit(1000.0)).alias("trip_distance_sum_km"))
    return agg.select(*[f.name for f in FACT_CONTRACT.fields])


def _totals(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("trip_distance_sum_km").alias("km"))


def daily_trip_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates = dim_date.select("dim_date_id", "date")
    joined = fact.join(dates, fact["dim_date_id_trip"] == dates["dim_date_id"], "left")
    return _totals(joined, ["date"])


def trips_by_weather(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    weather = dim_weather.select("scd_dim_weather_id", "weather_main")
    joined = fact.join(weather, "scd_dim_weather_id", "left")
    return _totals(joined, ["weather_main", "period_of_day"])


def trips_by_rider_group(fact: DataFrame) -> DataFrame:
    return _totals(fact, ["user_type", "age_range", "gender"])


def trip_report(fact: DataFrame, dim_date: DataFrame, dim_weather: DataFrame,
                by: Sequence[str]) -> DataFrame:
    """Trips and kilometres by any attributes of the fact grain, the calendar and
    the weather dimension. Both lookups are left joins, since fact keys can be NULL;
    a dimension is joined only when one of its attributes is asked for."""
    date_cols = [c for c in by if c in {"date", "month", "year", "month_name", "quarter"}]
    weather_cols = [c for c in by if c in set(dim_weather.columns) - {"scd_dim_weather_id"}]
    df = fact
    if date_cols:
        dates = dim_date.select("dim_date_id", *date_cols)
        df = df.join(dates, df["dim_date_id_trip"] == dates["dim_date_id"], "left").drop("dim_date_id")
    if weather_cols:
        weather = dim_weather.select("scd_dim_weather_id", *weather_cols)
        df = df.join(weather, "scd_dim_weather_id", "left")
    return _totals(df, list(by))
