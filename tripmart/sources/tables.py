"""Raw tables as the loader leaves them, read as Parquet from a folder.

The folder is an argument: ``{folder}/{name}.parquet`` for each raw table.
Column lists here are the raw schemas; readers select only what a model needs,
so Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 15 positional fields of a trip CSV file, in file order, with their types.
TRIP_SOURCE_FIELDS = [
    ("tripduration", T.LongType()),
    ("starttime", T.TimestampNTZType()),
    ("stoptime", T.TimestampNTZType()),
    ("start_station_id", T.LongType()),
    ("start_station_name", T.StringType()),
    ("start_station_latitude", T.DoubleType()),
    ("start_station_longitude", T.DoubleType()),
    ("end_station_id", T.LongType()),
    ("end_station_name", T.StringType()),
    ("end_station_latitude", T.DoubleType()),
    ("end_station_longitude", T.DoubleType()),
    ("bikeid", T.LongType()),
    ("usertype", T.StringType()),
    ("birth_year", T.LongType()),
    ("gender", T.LongType()),
]
TRIP_SOURCE_COLUMNS = [name for name, _ in TRIP_SOURCE_FIELDS]

# Lineage columns added to every raw row on load.
LINEAGE_FIELDS = [
    ("metadata_filename", T.StringType()),
    ("metadata_file_row_number", T.LongType()),
    ("metadata_file_last_modified", T.TimestampNTZType()),
]
LINEAGE_COLUMNS = [name for name, _ in LINEAGE_FIELDS]

RAW_TRIPS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_SOURCE_FIELDS + LINEAGE_FIELDS])
RAW_WEATHER_SCHEMA = T.StructType([T.StructField("data", T.StringType())]
                                  + [T.StructField(n, t) for n, t in LINEAGE_FIELDS])
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_modified", T.TimestampNTZType()),
])
LANDED_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("stage_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

RAW_SCHEMAS = {
    "bike_trips": RAW_TRIPS_SCHEMA,
    "weather_docs": RAW_WEATHER_SCHEMA,
    "trip_csv_lines": CSV_LINES_SCHEMA,
    "weather_json_lines": CSV_LINES_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; known tables are projected onto their declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
