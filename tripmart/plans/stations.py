"""What happens to bikes at stations: running balances, and moves without a trip.

All functions take the latest version of each trip. Stations are told apart by
id alone. One station or bike can hold a large share of all trips, so running
values are carried from month to month instead of being computed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import haversine_m
from tripmart.operators.running import previous_row, running_total


def _month(ts: str):
    return F.date_trunc("month", ts).cast("timestamp_ntz")


def station_balance(trips: DataFrame) -> DataFrame:
    """Departures and arrivals for each station and hour that has any, and the balance up to its end.

    A trip without a station or time on one side counts on the other side only."""
    def side(station: str, time: str, departures: int) -> DataFrame:
        return trips.select(F.col(station).alias("station_id"), F.date_trunc("hour", time).cast("timestamp_ntz").alias("hour"),
                            F.lit(departures).alias("departures"), F.lit(1 - departures).alias("arrivals"))

    events = side("start_station_id", "starttime", 1).unionByName(side("end_station_id", "stoptime", 0))
    hours = events.where("station_id IS NOT NULL AND hour IS NOT NULL").groupBy("station_id", "hour").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    hours = hours.withColumn("_net", F.col("arrivals") - F.col("departures")).withColumn("_month", _month("hour"))
    return running_total(hours, ["station_id"], "_month", ["hour"], "_net", "balance").select(
        "station_id", "hour", "departures", "arrivals", "balance")


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Trips that start at another station than the one where the same bike's last trip ended.

    A trip without stations still is the last trip of the next one; no move is reported then."""
    ends = ["stoptime", "end_station_id", "end_station_latitude", "end_station_longitude"]
    chained = previous_row(
        trips.select("bikeid", "starttime", "start_station_id", "start_station_latitude", "start_station_longitude", *ends)
        .withColumn("_month", _month("starttime")), ["bikeid"], "_month", ["starttime"], ends, "_last")
    moved = chained.where("_last.end_station_id != start_station_id")
    return moved.withColumn("_lat", F.col("_last.end_station_latitude")).withColumn(
        "_lon", F.col("_last.end_station_longitude")).select(
        "bikeid", "starttime", F.col("_last.stoptime").alias("left_at"),
        F.col("_last.end_station_id").alias("from_station_id"), F.col("start_station_id").alias("to_station_id"),
        haversine_m("_lat", "_lon", "start_station_latitude", "start_station_longitude").alias("distance_meters"))
