"""Loads of landed files that stop halfway, are repeated, or hold odd lines."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tripmart import jobs
from tripmart.operators import loads
from tripmart.sources.tables import CSV_LINES_SCHEMA

T0, T1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
# A made-up trip line.
TRIP = "60,2019-12-28 04:19:12,2019-12-28 04:20:12,1,A St,40.7,-73.9,2,B St,40.8,-73.8,7,Customer,1979,2"


def lines(spark, path: str, texts: list[str], modified: dt.datetime = T0):
    return spark.createDataFrame([(path, i, t, modified) for i, t in enumerate(texts, 1)], CSV_LINES_SCHEMA)


@pytest.fixture
def stopping(monkeypatch):
    """Makes the next load stop after its rows are written and before its files are listed."""
    def stop(*args):
        monkeypatch.undo()
        raise KeyboardInterrupt
    return lambda: monkeypatch.setattr(loads, "_list_files", stop)


def test_landed_weather_files(spark, data_dir):
    folder = f"{data_dir}/odd"
    landed = spark.read.parquet(f"{folder}/weather_json_lines.parquet")
    old = {tuple(r) for r in spark.read.parquet(f"{folder}/weather_docs.parquet").select(
        "metadata_filename", "metadata_file_last_modified").distinct().collect()}
    expected = sorted((r.file_path, r.line) for r in landed.collect() if "weather" in r.file_path and "json" in r.file_path
                      and (r.file_path, r.file_modified) not in old and r.line.strip())
    added = jobs.ingest_weather_files(spark, folder)
    assert sorted((r.metadata_filename, r.data) for r in added.collect()) == expected
    assert len(expected) > 0
