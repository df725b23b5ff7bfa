"""The arrival ledger on hand-written notifications (made up for the test): batch rules and stream restarts."""

import datetime as dt
import json
import os

from airledger.operators import arrivals
from airledger.schemas import ARRIVAL_MESSAGE
from airledger.streaming import arrivals as streaming
from airledger.sources.tables import stream_table


def note(key, t):
    return json.dumps({"Records": [{"eventTime": t, "s3": {"object": {"key": key}}}]})


T0 = dt.datetime(2022, 4, 1, 10, 0, 0)
GOOD = "2022-04-01T10:00:00.123Z"
MESSAGES = [
    ("m1", note("weather/x/a.csv", GOOD)),
    ("m2", note("sensor/b", "2022-04-01T10:00:00.000Z")),
    ("m3", note("pollution/a+b%2Cc", GOOD)),
    ("m4", note("weather/x/", GOOD)),
    ("m5", note("misc/c", GOOD)),
    ("m6", note("Weather/c", GOOD)),
    ("m7", note("weather/d", "2022-04-01T10:00:00Z")),
    ("m8", "not json"),
    ("m9", json.dumps({"Records": []})),
    ("m10", json.dumps({"Event": "s3:TestEvent"})),
    ("m1", note("weather/x/a.csv", GOOD)),
    ("m11", note("weather/x/a.csv", GOOD)),
    ("m12", json.dumps({"Records": [{"eventTime": GOOD, "s3": {"object": {"key": "weather/y/z"}}},
                                    {"eventTime": GOOD, "s3": {"object": {"key": "misc/q"}}}]})),
]
LEDGER = {
    ("a.csv", "2022-04-01T10:00:00.123000"),
    ("b", "2022-04-01T10:00:00"),
    ("a+b%2Cc", "2022-04-01T10:00:00.123000"),
    ("", "2022-04-01T10:00:00.123000"),
    ("z", "2022-04-01T10:00:00.123000"),
}
DEAD = {"m5": "disallowed_prefix", "m6": "disallowed_prefix", "m7": "bad_event_time", "m8": "malformed_body",
        "m9": "malformed_body", "m10": "malformed_body"}


def frame(spark, rows, start=0):
    return spark.createDataFrame(
        [(m, b, T0 + dt.timedelta(minutes=start + i)) for i, (m, b) in enumerate(rows)], ARRIVAL_MESSAGE
    )


def test_batch_rules(spark):
    judged = arrivals.judge(arrivals.distinct_messages(frame(spark, MESSAGES)))
    assert {(r.FileName, r.Timestamp) for r in arrivals.ledger_rows(judged).collect()} == LEDGER
    assert {r.message_id: r.reason for r in arrivals.dead_letters(judged).collect()} == DEAD


def write_chunks(spark, folder, chunks):
    for i, rows in enumerate(chunks):
        frame(spark, rows, start=100 * i).coalesce(1).write.parquet(os.path.join(folder, f"chunk={i:03d}"))


def ledger_of(spark, paths):
    return {(r.FileName, r.Timestamp, r.Status) for r in streaming.read_ledger(spark, paths).collect()}


def test_stream_restart_equals_uninterrupted_run(spark, scratch):
    src = os.path.join(scratch, "in")
    chunks = [MESSAGES[i : i + 3] for i in range(0, len(MESSAGES), 3)]
    write_chunks(spark, src, chunks[:2])

    def run(paths):
        s = stream_table(spark, src, ARRIVAL_MESSAGE, files_per_batch=1)
        streaming.run_ledger(s, paths, snapshot_every=2).awaitTermination()

    stopped = streaming.LedgerPaths.under(os.path.join(scratch, "stopped"))
    run(stopped)
    for i, rows in enumerate(chunks[2:], start=2):
        frame(spark, rows, start=100 * i).coalesce(1).write.parquet(os.path.join(src, f"chunk={i:03d}"))
    run(stopped)
    run(stopped)  # nothing new: a third start changes nothing

    whole = streaming.LedgerPaths.under(os.path.join(scratch, "whole"))
    s = stream_table(spark, src, ARRIVAL_MESSAGE, files_per_batch=1)
    streaming.run_ledger(s, whole, snapshot_every=0).awaitTermination()
    assert os.path.isdir(os.path.join(stopped.ledger, "snapshots"))
    assert ledger_of(spark, stopped) == ledger_of(spark, whole) == {(f, t, 0) for f, t in LEDGER}
    dead = streaming.read_dead_letters(spark, stopped).collect()
    assert sorted(r.message_id for r in dead) == sorted(DEAD)


def test_replaying_a_batch_leaves_the_ledger_unchanged(spark, scratch):
    from airledger.streaming.sinks import write_batch

    paths = streaming.LedgerPaths.under(scratch)
    judged = arrivals.judge(frame(spark, MESSAGES))
    rows = arrivals.ledger_rows(judged)
    write_batch(rows, 0, paths.ledger)
    before = ledger_of(spark, paths)
    write_batch(rows, 0, paths.ledger)
    write_batch(rows, 1, paths.ledger)
    assert ledger_of(spark, paths) == before


def test_hourly_arrivals_and_dedup_streams(spark, scratch):
    src = os.path.join(scratch, "in")
    write_chunks(spark, src, [MESSAGES[:6], MESSAGES[6:]])
    s = stream_table(spark, src, ARRIVAL_MESSAGE, files_per_batch=1)
    streaming.run_hourly_arrivals(s, f"{scratch}/h", f"{scratch}/hc").awaitTermination()
    got = {(r.dataset, r.window_start, r.arrivals) for r in streaming.read_hourly_arrivals(spark, f"{scratch}/h").collect()}
    assert got == {("weather", T0, 4), ("sensor", T0, 1), ("pollution", T0, 1)}
    s = stream_table(spark, src, ARRIVAL_MESSAGE, files_per_batch=1)
    streaming.run_message_dedup(s, f"{scratch}/d", f"{scratch}/dc").awaitTermination()
    ids = [r.message_id for r in spark.read.parquet(f"{scratch}/d").collect()]
    assert sorted(ids) == sorted({m for m, _ in MESSAGES})


def test_snapshot_then_newer_batches(spark, scratch):
    from airledger.streaming.sinks import read_upserts, snapshot, write_batch

    schema = "k string, v bigint"
    for i, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        write_batch(spark.createDataFrame(rows, schema), i, scratch)
        if i == 1:
            assert snapshot(spark, scratch, schema, ["k"]) == 1
    write_batch(spark.createDataFrame([("b", 9)], schema), 3, scratch)
    got = {r.k: r.v for r in read_upserts(spark, scratch, schema, ["k"]).collect()}
    assert got == {"a": 2, "b": 9, "c": 3}
    assert snapshot(spark, scratch, schema, ["k"]) == 3
    assert {r.k: r.v for r in read_upserts(spark, scratch, schema, ["k"]).collect()} == got


def test_all_records_are_judged_when_asked(spark):
    rows = [("m12", MESSAGES[-1][1]), ("m9", MESSAGES[8][1])]
    judged = arrivals.judge(frame(spark, rows), all_records=True)
    got = sorted((r.message_id, r.raw_key, r.reason) for r in judged.collect())
    assert got == [("m12", "misc/q", "disallowed_prefix"), ("m12", "weather/y/z", None), ("m9", None, "malformed_body")]


def test_ledger_keyed_by_file_name_keeps_the_latest_event(spark, scratch):
    from airledger.streaming.sinks import write_batch

    late = [("n1", note("weather/x/a.csv", "2022-04-02T10:00:00.000Z"))]
    early = [("n2", note("weather/y/a.csv", "2022-04-01T10:00:00.5Z"))]
    paths = streaming.LedgerPaths.under(scratch, keys=("FileName",))
    write_batch(arrivals.ledger_rows(arrivals.judge(frame(spark, late))), 0, paths.ledger)
    write_batch(arrivals.ledger_rows(arrivals.judge(frame(spark, early))), 1, paths.ledger)
    assert ledger_of(spark, paths) == {("a.csv", "2022-04-02T10:00:00", 0)}
