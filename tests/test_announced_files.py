"""Announced files load once, whatever stops or repeats; messages and lines are made up here."""

import datetime as dt
import json

import pytest

from airledger.schemas import ARRIVAL_MESSAGE, READINGS
from airledger.sources.tables import stream_table
from airledger.streaming import announced

T0 = dt.datetime(2022, 4, 1)


def note(spark, folder, number, keys):
    """One more file of notifications."""
    rows = []
    for i, key in enumerate(keys):
        body = {"Records": [{"eventTime": "2022-04-01T10:00:00.5Z", "s3": {"object": {"key": key}}}]}
        rows.append((f"m{number}-{i}", json.dumps(body), T0 + dt.timedelta(hours=number, minutes=i)))
    spark.createDataFrame(rows, ARRIVAL_MESSAGE).coalesce(1).write.parquet(f"{folder}/part={number}")


def lines(spark, keys):
    out = {}
    for dataset, schema in READINGS.items():
        rows = [(*[None] * len(schema.fields), k) for k in keys if k.startswith(dataset)]
        out[dataset] = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields) + ", object_key string")
    return out


def ledger(spark, target):
    return {r["object_key"]: (r["first_sent"], r["status"], r["lines"]) for r in announced.read_file_ledger(spark, target).collect()}


def test_files_load_once_over_stops_and_reruns(spark, scratch, monkeypatch):
    source, target = f"{scratch}/in", f"{scratch}/out"
    a, b, late, empty = "pollution/1 (A, K)/a", "sensor/b", "weather/late", "weather/empty"
    listing = lambda *keys: spark.createDataFrame([(k,) for k in keys], "object_key string")
    readings = lines(spark, [a, a, b, late, "pollution/other"])

    def run(*listed):
        announced.run_announcements(stream_table(spark, source, ARRIVAL_MESSAGE), target).awaitTermination()
        return announced.load_announced(spark, listing(*listed), readings, target)

    def loaded():
        return sorted(r["object_key"] for d in READINGS for r in announced.loaded_lines(spark, target, d).select("object_key").collect())

    note(spark, source, 0, ["pollution/1+%28A%2C+K%29/a", "weather/late", "misc/x"])
    at = lambda number, i: T0 + dt.timedelta(hours=number, minutes=i)
    # The job stops after the lines are written and before the ledger says so.
    with monkeypatch.context() as stopped:
        stopped.setattr(announced, "commit", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            run(a, b)
    assert ledger(spark, target) == {a: (at(0, 0), 0, 0), late: (at(0, 1), 0, 0)} and loaded() == []
    assert run(a, b)
    assert ledger(spark, target) == {a: (at(0, 0), 1, 2), late: (at(0, 1), 0, 0)} and loaded() == [a, a]
    # Announced again, and listed at last.
    note(spark, source, 1, ["sensor/b", "pollution/1+(A,+K)/a", "weather/empty"])
    assert run(a, b, late, empty)
    want = {a: (at(0, 0), 1, 2), late: (at(0, 1), 1, 1), b: (at(1, 0), 1, 1), empty: (at(1, 2), 1, 0)}
    assert ledger(spark, target) == want and loaded() == sorted([a, a, b, late])
    assert run(a, b, late, empty) is None
    assert ledger(spark, target) == want
