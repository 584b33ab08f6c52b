"""The load cursor: the newest value of a column already loaded, or a default."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_watermark(df: DataFrame | None, col: str, default: dt.datetime) -> dt.datetime:
    """Maximum of ``col``; ``default`` when the table is missing, empty or all NULL.

    One aggregate with partial maxima per task; only the scalar reaches the driver.
    """
    if df is None:
        return default
    value = df.agg(F.max(col).alias("m")).first()["m"]
    return default if value is None else value
