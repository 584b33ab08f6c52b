"""A stored weather history that new documents extend.

Three tables below a build's workspace hold the weather by month of observation:
the staged readings, their version history and the type 2 dimension. New
documents touch few months, so only these are read and rewritten. The staged
reading of a time carries its document's place and file time, so the winner
among all documents is the winner among the staged one and the new ones, and
older documents are not parsed again.

Applying documents a second time changes nothing. A run notes the loads it took
last, so a run that stopped in between is made up for by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import loads
from tripmart.operators.dedup import first_per_key
from tripmart.operators.history import snapshot
from tripmart.operators.quality import enforce_contract
from tripmart.operators.tables import overwrite_partitions, touched_partitions, write_table
from tripmart.plans import dimensions as dims
from tripmart.plans import staging
from tripmart.plans.build import Build
from tripmart.plans.loading import ingest_weather_lines
from tripmart.sources.tables import LINEAGE_COLUMNS, RAW_WEATHER_SCHEMA
from tripmart.sources.weather_json import READING_COLUMNS

MONTH = "reading_month"
READING = [*READING_COLUMNS, *LINEAGE_COLUMNS]
DIM_ORDER = ["time_readable", "city_latitude", "city_longitude"]


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("time_readable", "yyyyMM"))


def _dimension(history: DataFrame) -> DataFrame:
    return enforce_contract(dims.dim_weather(dims.conform_weather(history)), dims.DIM_WEATHER_CONTRACT)


def open_store(b: Build, docs: DataFrame) -> None:
    """Build whichever of the tables is missing from the documents delivered so far."""
    if b.table("stored_weather/staged") is None:
        write_table(_by_month(staging.stage_weather(docs)), b.path("stored_weather/staged"), [MONTH])
    if b.table("stored_weather/history") is None:
        write_table(_by_month(dims.snapshot_weather(docs)), b.path("stored_weather/history"), [MONTH])
    if b.table("stored_weather/dimension") is None:
        history = b.stored_weather("history")
        write_table(_by_month(_dimension(history)), b.path("stored_weather/dimension"), [MONTH], DIM_ORDER)


def extend_store(b: Build, docs: DataFrame, replay: bool = False) -> DataFrame:
    """Apply new documents to the three tables; returns the observation times whose open version changed.

    The history takes a winning document that is strictly newer than the open version, as in every snapshot.
    So one run adds one version for a time at most. With ``replay`` the deliveries are applied one after the
    other, as if each had had a run of its own."""
    batch = b.materialize("weather_batch", _by_month(staging.stage_weather(docs)))
    touched = touched_partitions(batch, MONTH)
    known = b.table("stored_weather/staged", batch.schema).where(touched)
    staged = b.materialize("weather_touched", first_per_key(
        known.unionByName(batch), ["time_readable"], staging.weather_winner_order("row_number")))
    stored = b.table("stored_weather/history", _by_month(b.stored_weather("history")).schema).where(touched)
    if replay:
        # The stored versions are the documents that won their time so far.
        history = dims.weather_versions(stored.select(*READING).unionByName(staging.weather_readings(docs).select(*READING)))
    else:
        history = snapshot(stored.drop(MONTH), staged.drop(MONTH), dims.WEATHER_KEY, "metadata_file_last_modified",
                           timestamp_keys=dims.WEATHER_KEY, refuse="none")
    history = b.materialize("weather_versions", history)
    changed = b.materialize("weather_changes", history.select("time_readable", "updated_at")
                            .exceptAll(stored.select("time_readable", "updated_at")).select("time_readable").distinct())
    for name, rows, order in (("staged", staged.drop(MONTH), []), ("history", history, []),
                              ("dimension", _dimension(history), DIM_ORDER)):
        overwrite_partitions(b.spark, b.path(f"stored_weather/{name}"), _by_month(rows), MONTH, order)
    b.forget("staged_weather", "weather_history", "dim_weather", "dim_weather_exact")
    return changed


def weather_run(b: Build, lines: DataFrame) -> DataFrame:
    """One scheduled run: load the weather files among ``lines`` that are new, extend the stored history by them
    and return the weather dimension."""
    docs = b.raw("weather_docs")
    open_store(b, docs)
    target, log = b.path("weather_docs_loaded"), b.path("stored_weather_loads")
    ingest_weather_lines(b.spark, lines, target, loaded=docs)
    names = loads.pending_loads(b.spark, target, log)
    if names:
        extend_store(b, loads.read_loads(b.spark, target, RAW_WEATHER_SCHEMA, names))
        loads.log_loads(b.spark, names, log)
    return b.dim_weather()
