"""Publishing tables under contracts, all at once or not at all.

New versions are written beside the published ones and checked there. One small
file, written last, then names the new version of every table of the release.
Readers follow the newest such file, so they see either the whole release or the
one before it. A table that breaks its contract keeps the whole release back,
because facts and dimensions of different builds do not fit together.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.quality import ContractError, enforce_contract
from tripmart.operators.tables import path_exists, write_clustered, write_table

RELEASES_SCHEMA = "release long, table string, path string"


@dataclass(frozen=True)
class Contract:
    """Columns with types, in published order; longest text for some; and what files are sorted by."""
    schema: T.StructType
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    cluster_by: tuple[str, ...] = ()


def _releases(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/releases"
    return spark.read.schema(RELEASES_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RELEASES_SCHEMA)


def published(spark: SparkSession, root: str, name: str, contract: Contract) -> DataFrame | None:
    """The published version of a table, or None before the first release that holds it."""
    newest = _releases(spark, root).where(F.col("table") == name).orderBy(F.desc("release")).first()
    return None if newest is None else spark.read.schema(contract.schema).parquet(f"{root.rstrip('/')}/{newest['path']}")


def refuse_long_text(df: DataFrame, contract: Contract, name: str) -> None:
    """Raise ``ContractError`` if a text is longer than declared."""
    if not contract.max_lengths:
        return
    longest = df.agg(*[F.max(F.length(c)).alias(c) for c in contract.max_lengths]).first()
    wrong = {c: longest[c] for c, most in contract.max_lengths.items() if (longest[c] or 0) > most}
    if wrong:
        raise ContractError(f"{name}: longest texts {wrong}, declared {dict(contract.max_lengths)}")


def publish(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, Contract]], root: str) -> None:
    """Publish all ``tables`` as one release below ``root``. Raises ``ContractError`` and changes nothing readers
    see if one of them breaks its contract. Earlier versions stay for readers that have them open."""
    release = (_releases(spark, root).agg(F.max("release")).first()[0] or 0) + 1
    checked = {name: enforce_contract(df, contract.schema) for name, (df, contract) in tables.items()}
    entries = []
    for name, df in checked.items():
        contract = tables[name][1]
        path = f"{name}/{uuid.uuid4().hex[:12]}"
        target = f"{root.rstrip('/')}/{path}"
        if contract.cluster_by:
            write_clustered(df, target, contract.cluster_by)
        else:
            write_table(df, target)
        refuse_long_text(spark.read.schema(contract.schema).parquet(target), contract, name)
        entries.append((release, name, path))
    spark.createDataFrame(entries, RELEASES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/releases")


def column_profile(df: DataFrame, contract: Contract, name: str) -> DataFrame:
    """One row for each column: mart, position, column_name, column_type, max_length, row_count, null_count and
    longest (of text columns with a value)."""
    parts = []
    for position, column in enumerate(contract.schema, 1):
        is_text = isinstance(column.dataType, T.StringType)
        longest = F.max(F.length(column.name)) if is_text else F.lit(None)
        parts.append(F.struct(
            F.lit(name).alias("mart"), F.lit(position).alias("position"), F.lit(column.name).alias("column_name"),
            F.lit(column.dataType.simpleString()).alias("column_type"),
            F.lit(contract.max_lengths.get(column.name)).cast("int").alias("max_length"),
            F.count("*").alias("row_count"), F.count_if(F.col(column.name).isNull()).alias("null_count"),
            longest.cast("int").alias("longest")))
    return df.agg(F.array(*parts).alias("_columns")).select(F.inline("_columns"))
