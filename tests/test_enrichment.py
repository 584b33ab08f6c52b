"""The weather of trips, picked without a copy of the trip for each candidate, and tables written as they lie."""

from __future__ import annotations

import datetime as dt
import glob

from tripmart.operators.dedup import repeats
from tripmart.operators.tables import write_in_place
from tripmart.plans import marts
from tripmart.plans.build import Build, RunParameters
from tripmart.plans.marts import with_weather

DAY = dt.datetime(2018, 5, 1)
WEATHER = ("scd_dim_weather_id string, time_readable timestamp_ntz, city_latitude double, city_longitude double, "
           "scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz")
FEATURES = ("bike_id long, start_time timestamp_ntz, trip_start_date date, start_time_min timestamp_ntz, "
            "start_time_max timestamp_ntz, start_station_latitude_min double, start_station_latitude_max double, "
            "start_station_longitude_min double, start_station_longitude_max double")


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def feature(bike: int, hours: float, lat: float | None = 40.7) -> tuple:
    time, band = at(hours), dt.timedelta(minutes=120)
    edges = (None, None) if lat is None else (lat - 0.11, lat + 0.11)
    return (bike, time, time.date(), time - band, time + band, *edges, -74.1, -73.9)


def test_each_trip_stays_one_row_with_its_best_weather(spark):
    always = (dt.datetime(1900, 1, 1), dt.datetime(9999, 12, 31))
    readings = [(f"w{h}", at(h), 40.7, -74.0, *always) for h in (8, 9, 10.5, 12, 23)]
    readings += [("later", at(7.5), 40.7, -74.0, at(20), always[1])]
    weather = spark.createDataFrame(readings, WEATHER)
    trips = [feature(1, 10), feature(2, 16), feature(3, 10, 50.0), feature(4, 10, None), feature(5, 24.5), feature(6, 40)]
    found = {pick: {r.bike_id: r.best and (r.best.id, r.best.minutes)
                    for r in with_weather(spark.createDataFrame(trips, FEATURES), weather, pick).collect()}
             for pick in ("earliest", "nearest")}
    none = {3: None, 4: None, 6: None}
    assert found["earliest"] == {1: ("w8", -120), 2: ("w8", -480), 5: ("w23", -90)} | none
    assert found["nearest"] == {1: ("w10.5", 30), 2: ("w12", -240), 5: ("w23", -90)} | none
    assert with_weather(spark.createDataFrame(trips, FEATURES), weather).count() == len(trips)


def test_rows_in_order_are_written_where_they_are(spark, tmp_path):
    rows = spark.range(0, 4000, numPartitions=4).selectExpr("id", "CAST(id DIV 500 AS string) AS month")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_in_place(rows, str(tmp_path / "t"), ["month"])
    assert len(glob.glob(f"{tmp_path}/t/month=*/*.parquet")) == 8
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "t")).select("id", "month").collect())) == sorted(map(tuple, rows.collect()))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting


def test_only_source_columns_of_trips_are_shuffled(spark, data_dir):
    b = Build(spark, f"{data_dir}/odd")
    b.first_run()
    assert b.table("trip_features") is None  # worked out from the stored history instead
    features = b.features(RunParameters())
    assert features.columns == marts.FEATURE_COLUMNS
    dealt = marts.dealt_by_day(features)
    assert not set(dealt.columns) & set(marts.following())
    again = dealt.withColumns(marts.following()).select(*marts.FEATURE_COLUMNS)
    assert again.exceptAll(features).count() == 0 == features.exceptAll(again).count()


def test_repeats_compares_keys_beyond_their_hash(spark):
    # A hash over several columns passes over NULL, so these two keys share one.
    rows = [("a", None, 1), (None, "a", 2)]
    df = spark.createDataFrame(rows, "k string, l string, v int")
    assert not repeats(df, ["k", "l"])
    assert repeats(df.union(spark.createDataFrame([(None, "a", 3)], df.schema)), ["k", "l"])
