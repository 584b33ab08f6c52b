"""Column expressions shared by the models: text, geography, time and banding.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels of the history tables: the start of the first version of a key and
# the end of a version that is still open.
MIN_DATE = dt.datetime(1900, 1, 1, 0, 0, 0)
MAX_DATE = dt.datetime(9999, 12, 31, 0, 0, 0)
EPOCH = dt.datetime(1970, 1, 1, 0, 0, 0)

# Text format of timestamps inside hashed surrogate keys.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Text hashed in place of a NULL part of a surrogate key.
KEY_NULL_TOKEN = "<null>"

# Mean earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def ntz(value: dt.datetime) -> Column:
    """A timestamp literal without time zone."""
    return F.lit(value).cast("timestamp_ntz")


def col_of(c: Column | str) -> Column:
    """A Column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _number_text_sql(ref: str) -> str:
    plain = f"CAST({ref} AS STRING)"
    via_decimal = (f"regexp_replace(regexp_replace(CAST(CAST({ref} AS DECIMAL(38,18)) AS STRING), "
                   f"'0+$', ''), '[.]$', '.0')")
    return f"CASE WHEN {ref} IS NULL THEN NULL WHEN instr({plain}, 'E') > 0 THEN {via_decimal} ELSE {plain} END"


def number_text(name: str) -> Column:
    """Shortest round-trip decimal text of a double column, '.0' for whole numbers.

    Spark's own text uses exponent notation below 1e-3 and from 1e7; those
    values go through a decimal cast, which keeps the same shortest digits.
    The helpers here build one SQL expression each, so a projection with many
    of them stays cheap to plan.
    """
    return F.expr(_number_text_sql(quoted(name)))


def wkt_point(lon: str, lat: str) -> Column:
    """'POINT(lon lat)' text; NULL when either coordinate is NULL."""
    return F.expr(f"concat('POINT(', {_number_text_sql(quoted(lon))}, ' ', "
                  f"{_number_text_sql(quoted(lat))}, ')')")


def geo_point(lon: str, lat: str) -> Column:
    """Point value as struct<lon, lat>; NULL when either coordinate is NULL."""
    x, y = quoted(lon), quoted(lat)
    return F.expr(f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL "
                  f"THEN named_struct('lon', CAST({x} AS DOUBLE), 'lat', CAST({y} AS DOUBLE)) END")


def capitalize_first(s: Column | str) -> Column:
    """Upper-case the first character and keep the rest unchanged."""
    s = col_of(s)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substr(s, F.lit(2)))


def surrogate_key(*parts: str, timestamp_parts: Sequence[bool] | None = None) -> Column:
    """Lower-case hex MD5 of the named columns as text joined by '-', NULL parts
    replaced by a token. Parts flagged in ``timestamp_parts`` are formatted with
    KEY_TIMESTAMP_FORMAT."""
    flags = list(timestamp_parts) if timestamp_parts is not None else [False] * len(parts)
    texts = []
    for part, is_ts in zip(parts, flags):
        ref = quoted(part)
        text = f"date_format({ref}, '{KEY_TIMESTAMP_FORMAT}')" if is_ts else f"CAST({ref} AS STRING)"
        texts.append(f"coalesce({text}, '{KEY_NULL_TOKEN}')")
    return F.expr(f"md5(concat_ws('-', {', '.join(texts)}))")


def from_epoch_seconds(s: Column | str) -> Column:
    """Epoch seconds (possibly fractional) as a UTC wall-clock timestamp_ntz."""
    s = col_of(s)
    micros = F.round(s.cast("double") * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, ntz(EPOCH))


def clock_duration(seconds: Column | str) -> Column:
    """Seconds as clock text HH:mm:ss, wrapping at 24 hours (-1 gives 23:59:59)."""
    seconds = col_of(seconds)
    return F.date_format(F.timestamp_add("SECOND", seconds, ntz(EPOCH)), "HH:mm:ss")


def minute_diff(start: Column | str, end: Column | str) -> Column:
    """Signed minutes from start to end counting minute boundaries."""
    a = F.date_trunc("minute", col_of(start)).cast("timestamp_ntz")
    b = F.date_trunc("minute", col_of(end)).cast("timestamp_ntz")
    return F.timestamp_diff("MINUTE", a, b)


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance in metres on a sphere; NULL if any coordinate is NULL.
    Rounding noise above 1 is clamped without turning NULL into a value."""
    p1, p2 = f"radians({quoted(lat1)})", f"radians({quoted(lat2)})"
    dlat = f"({p2} - {p1})"
    dlon = f"(radians({quoted(lon2)}) - radians({quoted(lon1)}))"
    h = f"(pow(sin({dlat} / 2), 2) + cos({p1}) * cos({p2}) * pow(sin({dlon} / 2), 2))"
    return F.expr(f"{2 * EARTH_RADIUS_M!r}D * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0D ELSE {h} END))")


def _band_sql(ref: str, ranges: Sequence[tuple[float | None, float | None, str]], default: str) -> str:
    whens = []
    for lo, hi, label in ranges:
        conds = [f"{ref} >= {lo!r}" if lo is not None else None, f"{ref} <= {hi!r}" if hi is not None else None]
        whens.append(f"WHEN {' AND '.join(c for c in conds if c) or 'true'} THEN '{label}'")
    return f"CASE {' '.join(whens)} ELSE '{default}' END"


def band(name: str, ranges: Sequence[tuple[float | None, float | None, str]], default: str) -> Column:
    """Label by the first inclusive range [lo, hi] that holds the value; else ``default``."""
    return F.expr(_band_sql(quoted(name), ranges, default))


# Hours of the day for each period label; every other hour (and NULL) is Night.
PERIODS_OF_DAY = [(6, 11, "Morning"), (12, 17, "Afternoon"), (18, 20, "Evening")]

# Rider age bands in years; negative or NULL ages are Unknown.
AGE_RANGES = [(0, 17, "0-17"), (18, 24, "18-24"), (25, 34, "25-34"), (35, 44, "35-44"),
              (45, 54, "45-54"), (55, 64, "55-64"), (65, None, "65+")]

# Trip distance bands in metres as published: the gaps between N000 and N001
# fall through to '5+'.
DISTANCE_RANGES = [(0, 1000, "0-1"), (1001, 2000, "1-2"), (2001, 3000, "2-3"),
                   (3001, 4000, "3-4"), (4001, 5000, "4-5")]

# Trip duration bands in whole minutes.
DURATION_RANGES = [(0, 10, "0-10"), (11, 20, "11-20"), (21, 30, "21-30"),
                   (31, 40, "31-40"), (41, 50, "41-50")]

# Gender codes of the trip files.
GENDER_LABELS = {1: "Male", 2: "Female"}


def period_of_day(ts: str) -> Column:
    return F.expr(_band_sql(f"hour({quoted(ts)})", PERIODS_OF_DAY, "Night"))


def age_range(age: str) -> Column:
    return band(age, AGE_RANGES, "Unknown")


def gender_label(code: str) -> Column:
    ref = quoted(code)
    whens = " ".join(f"WHEN {ref} = {value} THEN '{label}'" for value, label in GENDER_LABELS.items())
    return F.expr(f"CASE {whens} ELSE 'Unknown' END")


def distance_range(metres: str, contiguous: bool = False) -> Column:
    """Distance band of a trip; ``contiguous`` closes the gaps between bands."""
    if not contiguous:
        return band(metres, DISTANCE_RANGES, "5+")
    d = quoted(metres)
    whens = [f"WHEN {d} >= 0 AND {d} <= 1000 THEN '0-1'"]
    for km in range(1, 5):
        whens.append(f"WHEN {d} > {km * 1000} AND {d} <= {(km + 1) * 1000} THEN '{km}-{km + 1}'")
    return F.expr(f"CASE {' '.join(whens)} ELSE '5+' END")



def duration_range(seconds: str) -> Column:
    return F.expr(_band_sql(f"round({quoted(seconds)} / 60, 0)", DURATION_RANGES, "50+"))


def kelvin_to_celsius(k: Column | str) -> Column:
    return col_of(k) - F.lit(273.15)
