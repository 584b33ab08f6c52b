"""Weather runs over a stored history: against a replay in plain Python, repeated, and stopped halfway."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tripmart.operators import loads
from tripmart.plans import weather_store
from tripmart.plans.build import Build
from tripmart.session import new_workspace


def run(spark, folder: str, store: str):
    b = Build(spark, folder, store)
    return weather_store.weather_run(b, b.raw("weather_json_lines"))


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_run_that_stopped_before_its_end_is_made_up_for(spark, data_dir, monkeypatch):
    folder, store = f"{data_dir}/odd", new_workspace(spark, "weather")
    written = []

    def stop(*args, **options):
        if written:
            monkeypatch.undo()
            raise KeyboardInterrupt
        written.append(overwrite(*args, **options))

    overwrite = weather_store.overwrite_partitions
    monkeypatch.setattr(weather_store, "overwrite_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        run(spark, folder, store)
    assert rows(run(spark, folder, store)) == rows(run(spark, folder, new_workspace(spark, "weather")))


def test_only_touched_months_are_rewritten(spark, data_dir):
    b = Build(spark, f"{data_dir}/odd")
    weather_store.open_store(b, b.raw("weather_docs"))
    history = b.path("stored_weather/history")
    before = dict((d, sorted(f)) for d, _, f in os.walk(history))
    doc = '{"time": 1483228800, "city": {"id": 1, "coord": {"lat": 40.7, "lon": -74.0}}}'  # made up: 2017-01-01
    new = spark.createDataFrame([(doc, "weather-x.json", 10**6, dt.datetime(2021, 1, 1))], b.raw("weather_docs").schema)
    changed = weather_store.extend_store(b, new)
    assert [r[0] for r in changed.collect()] == [dt.datetime(2017, 1, 1)]
    after = dict((d, sorted(f)) for d, _, f in os.walk(history))
    assert {os.path.basename(d) for d in after if before.get(d) != after[d]} - {"history"} == {"reading_month=201701"}
    assert loads.pending_loads(spark, b.path("weather_docs_loaded"), b.path("log")) == []
