"""The scheduled build: models wired together over one workspace folder.

A ``Build`` reads the raw tables from a folder and writes each model it
computes below its workspace, then reads it back. Writing cuts the lineage (a
lost executor only recomputes from the last written table) and lets later
models share one result instead of recomputing it.

Tables, by their folder under the workspace:

* ``staged_weather``: one row per observation time, upserted each run.
* ``weather_history``: weather versions by delivery time.
* ``dim_weather``, ``dim_date``: published dimensions.
* ``stored_weather``: instead of these, weather tables by month that each run extends (see ``weather_store``).
* ``trip_history``: trip versions, partitioned by start month.
* ``enriched_trips``: one row per trip, partitioned by start month and upserted.
* ``fact_trips``: the aggregate fact, rebuilt in full.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.dedup import repeats
from tripmart.operators.loads import read_loaded
from tripmart.operators.publish import publish, published
from tripmart.operators.quality import enforce_contract
from tripmart.operators.tables import (
    overwrite_partitions, read_if_exists, replace_table, staged_copy, touched_partitions, upsert, upsert_table,
    write_clustered, write_in_place, write_table,
)
from tripmart.operators.watermark import high_watermark
from tripmart.plans import dimensions as dims
from tripmart.plans import marts, staging
from tripmart.session import apply_settings, new_workspace
from tripmart.sources.tables import read_table

# Window in days that reaches every later trip: a thousand years.
FULL_SPAN_DAYS = 365_000

MONTH_COL = "start_month"


@dataclass(frozen=True)
class RunParameters:
    """Watermark and extraction window of one run."""
    watermark: dt.datetime = staging.FIRST_RUN_WATERMARK
    window_days: int = FULL_SPAN_DAYS


class Build:
    """Models over the raw tables in ``folder``, written below ``workspace``."""

    def __init__(self, spark: SparkSession, folder: str, workspace: str | None = None):
        apply_settings(spark)
        self.spark = spark
        self.folder = folder
        self.root = (workspace or new_workspace(spark, "build")).rstrip("/")
        self._cache: dict[str, DataFrame] = {}
        self._extra_raw: dict[str, list[str]] = {}

    # -- plumbing -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def raw(self, name: str) -> DataFrame:
        """A raw table of the input folder plus any rows this build loaded into it."""
        df = read_table(self.spark, self.folder, name)
        for path in self._extra_raw.get(name, []):
            extra = read_loaded(self.spark, path, df.schema)
            if extra is not None:
                df = df.unionByName(extra)
        return df

    def add_raw_trips(self, path: str) -> None:
        """Treat the raw trip rows loaded at ``path`` as part of the raw trip table."""
        self._extra_raw.setdefault("bike_trips", []).append(path)

    def table(self, name: str, schema: T.StructType | str | None = None) -> DataFrame | None:
        return read_if_exists(self.spark, self.path(name), schema)

    def materialize(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        write_table(df, self.path(name), partition_by)
        out = self.spark.read.parquet(self.path(name))
        self._cache[name] = out
        return out

    def forget(self, *names: str) -> None:
        """Read these tables anew from now on, since they were rewritten."""
        for name in names:
            self._cache.pop(name, None)

    # -- weather ------------------------------------------------------------
    def stored_weather(self, name: str) -> DataFrame | None:
        """A table of the stored weather (see ``weather_store``), if this workspace keeps one."""
        table = self.table(f"stored_weather/{name}")
        return None if table is None else table.drop("reading_month")

    def staged_weather(self) -> DataFrame:
        """Stage all weather documents and upsert them on observation time."""
        if "staged_weather" not in self._cache:
            batch = staging.stage_weather(self.raw("weather_docs"))
            merged = upsert(self.table("staged_weather"), batch, ["time_readable"])
            replace_table(merged, self.path("staged_weather"))
            self._cache["staged_weather"] = self.table("staged_weather")
        return self._cache["staged_weather"]

    def weather_history(self) -> DataFrame:
        if "weather_history" not in self._cache:
            stored = self.stored_weather("history")
            if stored is None:
                stored = self.materialize("weather_history", dims.snapshot_weather(self.raw("weather_docs")))
            self._cache["weather_history"] = stored
        return self._cache["weather_history"]

    def conformed_weather(self) -> DataFrame:
        return dims.conform_weather(self.weather_history())

    def dim_weather(self, runs: str = "rank_difference") -> DataFrame:
        name = "dim_weather" if runs == "rank_difference" else f"dim_weather_{runs}"
        stored = self.stored_weather("dimension") if runs == "rank_difference" else None
        if stored is not None:
            return stored
        if name not in self._cache:
            dim = enforce_contract(dims.dim_weather(self.conformed_weather(), runs=runs),
                                   dims.DIM_WEATHER_CONTRACT)
            write_clustered(dim, self.path(name), ["time_readable", "city_latitude", "city_longitude"])
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def dim_date(self) -> DataFrame:
        if "dim_date" not in self._cache:
            dim = enforce_contract(dims.dim_date(self.spark), dims.DIM_DATE_CONTRACT)
            self.materialize("dim_date", dim)
        return self._cache["dim_date"]

    # -- trips --------------------------------------------------------------
    def staged_trips(self, params: RunParameters) -> DataFrame:
        return staging.stage_trips(self.raw("bike_trips"), params.watermark, params.window_days)

    def _history_by_month(self) -> DataFrame | None:
        first = dims.snapshot_trips(None, self.staged_trips(RunParameters()))
        return self.table("trip_history", first.withColumn(MONTH_COL, F.lit("")).schema)

    def trip_history(self, months: Column | None = None) -> DataFrame | None:
        """The trip history, or the part of it in the ``months`` of a condition on the start month."""
        hist = self._history_by_month()
        return None if hist is None else (hist if months is None else hist.where(months)).drop(MONTH_COL)

    def apply_trip_batch(self, staged: DataFrame, rerun: bool = False, late: bool = False) -> DataFrame:
        """Apply a staged window to the trip history, reading and rewriting only
        the start months it touches. Fails, writing nothing, if the batch repeats
        a key that has an open version (see ``snapshot_trips`` for ``rerun`` and ``late``)."""
        history = self._history_by_month()
        if history is None:
            versions = dims.snapshot_trips(None, staged).withColumn(MONTH_COL, F.col("start_time_year_month"))
            # Raw trips are appended as they are delivered, so they lie together by month.
            write_in_place(versions, self.path("trip_history"), [MONTH_COL])
        else:
            batch = staged.withColumn(MONTH_COL, F.col("start_time_year_month"))
            affected = history.where(touched_partitions(batch, MONTH_COL)).drop(MONTH_COL)
            updated = dims.snapshot_trips(affected, staged, rerun, late)
            overwrite_partitions(self.spark, self.path("trip_history"),
                                 updated.withColumn(MONTH_COL, F.col("start_time_year_month")), MONTH_COL)
        return self.trip_history()

    def features(self, params: RunParameters) -> DataFrame:
        """Features of one window, worked out from the stored trip history whenever they are read."""
        history = self._history_by_month()
        if history is None:
            raise ValueError("no trip history yet")
        end = params.watermark + dt.timedelta(days=params.window_days)
        in_window = history.where(F.col(MONTH_COL).between(f"{params.watermark:%Y%m}", f"{end:%Y%m}"))
        return marts.trip_features(in_window.drop(MONTH_COL), params.watermark, params.window_days)

    def enrich(self, features: DataFrame, pick: str = "earliest") -> DataFrame:
        return marts.enrich_trips(features, self.dim_weather(), self.dim_date(), pick=pick)

    def enriched_table(self, months: Column | None = None) -> DataFrame | None:
        """The enriched trips, or the part of them in the ``months`` of a condition on the start month."""
        types = marts.ENRICHED_TYPES | {MONTH_COL: "string"}
        t = self.table("enriched_trips", ", ".join(f"{name} {kind}" for name, kind in types.items()))
        return None if t is None else (t if months is None else t.where(months)).select(*marts.ENRICHED_COLUMNS)

    def upsert_enriched(self, batch: DataFrame) -> DataFrame:
        """Upsert by (bike_id, start_time), rewriting only the start months touched.
        The table has one row for each key, also where the bike is NULL."""
        with_month = batch.withColumn(MONTH_COL, F.date_format("start_time", "yyyyMM"))
        upsert_table(self.spark, self.path("enriched_trips"), with_month,
                     ["bike_id", "start_time"], MONTH_COL, null_safe=True)
        return self.enriched_table()

    def fact(self, enriched: DataFrame | None = None, contiguous: bool = False) -> DataFrame:
        enriched = enriched if enriched is not None else self.enriched_table()
        fact = enforce_contract(marts.fact_trips(enriched, contiguous=contiguous), marts.FACT_CONTRACT)
        name = "fact_trips" if not contiguous else "fact_trips_contiguous"
        with staged_copy(fact, self.path(name)) as rows:
            if repeats(rows, marts.FACT_GRAIN):
                raise ValueError(f"{name} repeats its grain")
            return self.materialize(name, rows)

    def publish(self, enriched: DataFrame | None = None) -> dict[str, DataFrame]:
        """Publish calendar, weather dimension and fact as one release; returns them as published."""
        fact = self.fact(enriched)
        tables = {"dim_date": self.dim_date(), "dim_weather": self.dim_weather(), "fact_trips": fact}
        root = self.path("marts")
        publish(self.spark, {name: (df, marts.CONTRACTS[name]) for name, df in tables.items()}, root)
        return {name: published(self.spark, root, name, marts.CONTRACTS[name]) for name in tables}

    # -- whole runs ---------------------------------------------------------
    def first_run(self, params: RunParameters = RunParameters(), pick: str = "earliest") -> DataFrame:
        """Stage, snapshot, build features and enrich one window from empty state."""
        self.apply_trip_batch(self.staged_trips(params))
        enriched = self.enrich(self.features(params), pick=pick)
        return self.upsert_enriched(enriched)

    def watermark(self) -> dt.datetime:
        return high_watermark(self.enriched_table(), "start_time", staging.FIRST_RUN_WATERMARK)
