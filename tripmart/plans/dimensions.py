"""History and dimension models: trip and weather snapshots, conformed weather,
the type 2 weather dimension, the calendar and the station history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import MAX_DATE, MIN_DATE, capitalize_first, kelvin_to_celsius, ntz
from tripmart.functions.columns import geo_point, wkt_point
from tripmart.operators.history import HISTORY_COLUMNS, scd2, snapshot, version_id
from tripmart.plans.staging import STAGED_WEATHER_COLUMNS, weather_readings, weather_winner_order
from tripmart.sources.tables import LINEAGE_COLUMNS

TRIP_KEY = ["bike_id", "start_time"]
WEATHER_KEY = ["time_readable"]

# The 15 attributes of the weather dimension, in published column order.
WEATHER_ATTRIBUTES = [
    "country", "city_name", "weather_main", "weather_detail", "temperature_celsius",
    "humidity", "wind_speed", "city_latitude", "city_longitude", "city_location",
    "temperature_kelvin", "pressure", "wind_deg", "city_id", "city_findname",
]

DIM_WEATHER_CONTRACT = T.StructType([
    T.StructField("scd_dim_weather_id", T.StringType()),
    T.StructField("time_readable", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_detail", T.StringType()),
    T.StructField("temperature_celsius", T.DoubleType()),
    T.StructField("humidity", T.LongType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("city_latitude", T.DoubleType()),
    T.StructField("city_longitude", T.DoubleType()),
    T.StructField("city_location", T.StringType()),
    T.StructField("temperature_kelvin", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("wind_deg", T.DoubleType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("city_findname", T.StringType()),
    T.StructField("scd_valid_from", T.TimestampNTZType()),
    T.StructField("scd_valid_to", T.TimestampNTZType()),
    T.StructField("scd_current_flag", T.StringType()),
])

DIM_DATE_CONTRACT = T.StructType([
    T.StructField("dim_date_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
])

# Calendar span of the date dimension; the end day is excluded.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2020, 1, 1)


def snapshot_trips(history: DataFrame | None, staged: DataFrame, rerun: bool = False, late: bool = False) -> DataFrame:
    """Trip history keyed by (bike_id, start_time), versioned by file time.

    A batch that repeats a key with an open version is refused. A ``rerun`` may
    hold rows that the history took in before: it drops those first, and then
    refuses only repeats that would close a version. ``late`` rows come from any
    number of deliveries, so they may repeat keys as well."""
    return snapshot(history, staged, TRIP_KEY, "metadata_file_last_modified", timestamp_keys=["start_time"],
                    refuse="none" if late else "changing_repeat" if rerun else "any_repeat",
                    delivered_by=LINEAGE_COLUMNS if rerun or late else ())


def snapshot_weather(raw_docs: DataFrame, winner: str = "row_number") -> DataFrame:
    """Weather history as successive deliveries changed the staged reading.

    Replaying staging after each delivery time t and applying the timestamp
    rule has a closed form: the winning document for a time only changes when
    a document delivered at t beats every document delivered before t, and
    then the new winner carries time t. So a version starts at each delivery
    time whose best document outranks all earlier deliveries of that time.
    All windows share one partitioning by observation time.
    """
    return weather_versions(weather_readings(raw_docs), winner)


def weather_versions(readings: DataFrame, winner: str = "row_number") -> DataFrame:
    """``snapshot_weather`` over parsed readings. Documents that never won a time can be left out."""
    by_time = Window.partitionBy("time_readable")
    ranked = readings.withColumn(
        "_rank", F.dense_rank().over(by_time.orderBy(*weather_winner_order(winner))))
    per_delivery = Window.partitionBy("time_readable", "metadata_file_last_modified").orderBy("_rank")
    best = (ranked.withColumn("_rn", F.row_number().over(per_delivery))
            .where(F.col("_rn") == 1).drop("_rn"))
    timeline = by_time.orderBy("metadata_file_last_modified")
    earlier = timeline.rowsBetween(Window.unboundedPreceding, -1)
    winners = (best.withColumn("_prev_best", F.min("_rank").over(earlier))
               .where(F.col("_prev_best").isNull() | (F.col("_rank") < F.col("_prev_best"))))
    versions = (winners
                .withColumn("city_location", wkt_point("city_longitude", "city_latitude"))
                .withColumn("city_location_geography", geo_point("city_longitude", "city_latitude"))
                .withColumn("updated_at", F.col("metadata_file_last_modified"))
                .withColumn("valid_from", F.col("updated_at"))
                .withColumn("valid_to", F.coalesce(F.lead("updated_at").over(timeline), ntz(MAX_DATE)))
                .withColumn("version_id", version_id(WEATHER_KEY, "updated_at", WEATHER_KEY)))
    return versions.select(*STAGED_WEATHER_COLUMNS, *HISTORY_COLUMNS)



def conform_weather(history: DataFrame) -> DataFrame:
    """Every weather version with Celsius and a capitalised description."""
    return history.select(
        "time_readable", "country", "city_name", "weather_main",
        capitalize_first("weather_description").alias("weather_detail"),
        kelvin_to_celsius("temperature").alias("temperature_celsius"),
        "humidity", "wind_speed", "city_latitude", "city_longitude", "city_location",
        F.col("temperature").alias("temperature_kelvin"),
        "pressure", "wind_deg", "city_id", "city_findname", "city_location_geography", "updated_at",
    )


def dim_weather(conformed: DataFrame, runs: str = "rank_difference") -> DataFrame:
    """Type 2 weather dimension over the conformed versions, ordered by update time."""
    return scd2(conformed, "dim_weather", "time_readable", WEATHER_ATTRIBUTES, "updated_at", runs=runs)


def current_rows(dim: DataFrame, flag: str = "scd_current_flag") -> DataFrame:
    return dim.where(F.col(flag) == "Y")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``."""
    days = (end - start).days
    dates = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return dates.select(
        F.date_format("date", "yyyyMMdd").alias("dim_date_id"),
        "date",
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.date_format("date", "MMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
    )


def station_observations(raw_trips: DataFrame) -> DataFrame:
    """Stations as each trip recorded them: start and end sides, keyed by id."""
    sides = []
    for side in ("start", "end"):
        sides.append(raw_trips.select(
            F.col(f"{side}_station_id").alias("station_id"),
            F.col(f"{side}_station_name").alias("station_name"),
            F.col(f"{side}_station_latitude").alias("latitude"),
            F.col(f"{side}_station_longitude").alias("longitude"),
            F.col("starttime").alias("observed_at")))
    obs = sides[0].unionByName(sides[1])
    return obs.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull())


STATION_ATTRIBUTES = ["station_name", "latitude", "longitude"]


def station_history(raw_trips: DataFrame) -> DataFrame:
    """Type 2 history of each station's name and coordinates.

    One station (a hub) can hold a large share of all trips, so runs are found
    in two levels instead of one window over each station. Level one orders
    observations within (station, day), which spreads a hub over many tasks,
    and marks changes inside each day. Level two compares each day's first
    observation with the previous day's last one, over a table with one row
    per station and day. Run starts are few, and the intervals come from them.
    """
    obs = station_observations(raw_trips).withColumn("_day", F.to_date("observed_at"))
    order = [F.col("observed_at").asc(), *[F.col(a).asc_nulls_last() for a in STATION_ATTRIBUTES]]
    in_day = Window.partitionBy("station_id", "_day").orderBy(*order)
    changed = F.lit(False)
    for a in STATION_ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(in_day))
    marked = obs.withColumn("_pos", F.row_number().over(in_day)).withColumn("_changed", changed)

    inner_starts = marked.where((F.col("_pos") > 1) & F.col("_changed"))

    # First and last observation of each (station, day), in the same order.
    first_cols = [F.col("observed_at")] + [F.col(a) for a in STATION_ATTRIBUTES]
    day_edges = marked.groupBy("station_id", "_day").agg(
        F.min_by(F.struct(*first_cols), F.struct(*order_key(STATION_ATTRIBUTES))).alias("_first"),
        F.max_by(F.struct(*first_cols), F.struct(*order_key(STATION_ATTRIBUTES))).alias("_last"),
    )
    by_station = Window.partitionBy("station_id").orderBy("_day")
    prev_last = F.lag("_last").over(by_station)
    day_changed = prev_last.isNull()
    for a in STATION_ATTRIBUTES:
        day_changed = day_changed | ~F.col("_first")[a].eqNullSafe(prev_last[a])
    day_starts = (day_edges.withColumn("_start", day_changed).where(F.col("_start"))
                  .select("station_id", "_day", F.col("_first.observed_at").alias("observed_at"),
                          *[F.col(f"_first.{a}").alias(a) for a in STATION_ATTRIBUTES]))
    starts = day_starts.unionByName(
        inner_starts.select("station_id", "_day", "observed_at", *STATION_ATTRIBUTES))

    runs = Window.partitionBy("station_id").orderBy(
        F.col("observed_at").asc(), *[F.col(a).asc_nulls_last() for a in STATION_ATTRIBUTES])
    out = (starts
           .withColumn("_run", F.row_number().over(runs))
           .withColumn("valid_to", F.coalesce(F.lead("observed_at").over(runs), ntz(MAX_DATE)))
           .withColumn("valid_from", F.when(F.col("_run") == 1, ntz(MIN_DATE)).otherwise(F.col("observed_at")))
           .withColumn("current_flag", F.when(F.col("valid_to") == ntz(MAX_DATE), "Y").otherwise("N")))
    return out.select("station_id", "station_name", "latitude", "longitude",
                      "valid_from", "valid_to", "current_flag")


def order_key(attrs: list[str]) -> list:
    """Sort key for min_by / max_by matching (time, attributes ascending, NULLs last)."""
    parts = [F.col("observed_at").alias("t")]
    for i, a in enumerate(attrs):
        parts.append(F.col(a).isNull().alias(f"n{i}"))
        parts.append(F.col(a).alias(f"v{i}"))
    return parts
