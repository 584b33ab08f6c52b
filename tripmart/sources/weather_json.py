"""Field extraction from raw weather JSON documents.

One ``from_json`` pass per document into a declared struct; a missing path is
NULL. Numbers that the staged table stores as integers are read as doubles and
rounded explicitly, so a fractional humidity does not void the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import from_epoch_seconds

_D, _S = T.DoubleType(), T.StringType()

WEATHER_DOC_SCHEMA = T.StructType([
    T.StructField("time", _D),
    T.StructField("city", T.StructType([
        T.StructField("id", _D),
        T.StructField("name", _S),
        T.StructField("findname", _S),
        T.StructField("country", _S),
        T.StructField("coord", T.StructType([T.StructField("lat", _D), T.StructField("lon", _D)])),
    ])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("main", _S),
        T.StructField("description", _S),
    ]))),
    T.StructField("main", T.StructType([
        T.StructField("temp", _D),
        T.StructField("pressure", _D),
        T.StructField("humidity", _D),
    ])),
    T.StructField("wind", T.StructType([T.StructField("speed", _D), T.StructField("deg", _D)])),
])

# The reading fields of a staged weather row, in staged column order (time first).
READING_COLUMNS = [
    "time_readable", "city_name", "country", "city_id", "city_findname", "city_latitude",
    "city_longitude", "weather_description", "weather_main", "temperature", "humidity",
    "pressure", "wind_speed", "wind_deg",
]


def parse_doc(data: Column | str) -> Column:
    """The document as a struct; NULL fields where paths are absent."""
    data = F.col(data) if isinstance(data, str) else data
    return F.from_json(data, WEATHER_DOC_SCHEMA, {"mode": "PERMISSIVE"})


def reading_columns(doc: Column) -> list[Column]:
    """The 14 reading fields of a parsed document, named and typed as staged."""
    first = F.get(doc["weather"], 0)
    return [
        from_epoch_seconds(doc["time"]).alias("time_readable"),
        doc["city"]["name"].alias("city_name"),
        doc["city"]["country"].alias("country"),
        F.round(doc["city"]["id"]).cast("bigint").alias("city_id"),
        doc["city"]["findname"].alias("city_findname"),
        doc["city"]["coord"]["lat"].alias("city_latitude"),
        doc["city"]["coord"]["lon"].alias("city_longitude"),
        first["description"].alias("weather_description"),
        first["main"].alias("weather_main"),
        doc["main"]["temp"].alias("temperature"),
        F.round(doc["main"]["humidity"], 0).cast("bigint").alias("humidity"),
        doc["main"]["pressure"].alias("pressure"),
        doc["wind"]["speed"].alias("wind_speed"),
        doc["wind"]["deg"].alias("wind_deg"),
    ]


def with_readings(docs: DataFrame, data_col: str = "data") -> DataFrame:
    """Raw documents plus their 14 reading fields; the raw columns are kept.

    The parsed document comes out of a one-element ``inline``, so a later
    filter on a reading (such as a missing time) stays above the parse
    instead of being pushed below it with a second copy of the JSON parse.
    """
    parsed = docs.select("*", F.inline(F.array(F.struct(parse_doc(data_col).alias("_doc")))))
    return parsed.select(*docs.columns, *reading_columns(F.col("_doc")))
