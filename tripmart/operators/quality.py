"""Data checks: each returns the offending rows, so an empty result is a pass.

``check_results`` counts the failures of many checks on one relation and returns
one summary row per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ContractError(ValueError):
    """A table's columns or types differ from its published contract."""


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-NULL values with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Repeated tuples (NULLs group together) with their counts."""
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose value is outside ``values``; NULL passes. Values are cast to
    the column's type, so text codes work against a numeric column."""
    dtype = df.schema[col].dataType
    accepted = [F.lit(v).cast(dtype) for v in values]
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows with ``col <= 0``; NULL passes."""
    return df.where(F.col(col) <= 0)


def check_rows(df: DataFrame, bad: Column) -> DataFrame:
    return df.where(bad)


@dataclass(frozen=True)
class Check:
    relation: str
    test: str
    columns: tuple[str, ...]
    values: tuple = ()

    @property
    def columns_text(self) -> str:
        return ",".join(self.columns)


def _failure_count_expr(df: DataFrame, check: Check) -> Column | None:
    """A row-level check as one aggregate expression, or None for grouped checks."""
    c = F.col(check.columns[0])
    if check.test == "not_null":
        return F.count_if(c.isNull())
    if check.test == "positive":
        return F.count_if(c <= 0)
    if check.test == "accepted_values":
        dtype = df.schema[check.columns[0]].dataType
        accepted = [F.lit(v).cast(dtype) for v in check.values]
        return F.count_if(c.isNotNull() & ~c.isin(*accepted))
    return None


def check_results(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row for each check on ``df``: relation, test, columns, failures and status.

    All row-level checks come from one aggregate over one scan. Each uniqueness
    check is a grouped count of its own."""
    def result(check: Check, failures: Column) -> Column:
        return F.struct(F.lit(check.relation).alias("relation"), F.lit(check.test).alias("test"),
                        F.lit(check.columns_text).alias("columns"), failures.cast("bigint").alias("failures"))

    counted = [(c, _failure_count_expr(df, c)) for c in checks]
    frames = []
    if rows := [result(c, e) for c, e in counted if e is not None]:
        frames.append(df.agg(F.array(*rows).alias("_results")).select(F.inline("_results")))
    for c in (c for c, e in counted if e is None):
        if c.test not in {"unique", "unique_combination"}:
            raise ValueError(f"unknown test {c.test!r}")
        repeated = check_unique(df, c.columns[0]) if c.test == "unique" else check_unique_combination(df, c.columns)
        frames.append(repeated.agg(F.array(result(c, F.count("*"))).alias("_results")).select(F.inline("_results")))
    return union_all(frames).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def enforce_contract(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Refuse a table whose column names or types differ from ``contract``;
    return it in contract order. Nullability is not compared."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in contract.fields}
    missing = [n for n in expected if n not in actual]
    extra = [n for n in actual if n not in expected]
    wrong = [n for n in expected if n in actual and actual[n] != expected[n]]
    if missing or extra or wrong:
        raise ContractError(
            f"contract mismatch: missing={missing} extra={extra} "
            f"wrong_types={[(n, actual[n].simpleString(), expected[n].simpleString()) for n in wrong]}")
    return df.select(*[f.name for f in contract.fields])


def freshness(df: DataFrame, source: str, col: str, as_of: dt.datetime,
              warn_days: float = 12, error_days: float = 24) -> DataFrame:
    """Age of the newest value of ``col`` at ``as_of``: 'pass', 'warn' or 'error'.

    Limits are exclusive; an empty table is an error.
    """
    newest = df.agg(F.max(col).alias("newest_loaded_at"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp_ntz").cast("timestamp"))
           - F.unix_micros(F.col("newest_loaded_at").cast("timestamp"))) / F.lit(86_400_000_000.0)
    return newest.select(
        F.lit(source).alias("source"), "newest_loaded_at", age.alias("age_days"),
    ).withColumn(
        "status",
        F.when(F.col("newest_loaded_at").isNull() | (F.col("age_days") > error_days), "error")
        .when(F.col("age_days") > warn_days, "warn").otherwise("pass"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
