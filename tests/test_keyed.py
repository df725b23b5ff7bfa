"""The keyed item table on hand-written puts (made up for the test)."""

import datetime as dt
import re

import pytest

from airledger.operators import keyed

T = dt.datetime(2022, 1, 1)
PUTS = [
    (1, 1, "1.91m", 100, "a", T),
    (2, 1, "1.91m", None, None, T + dt.timedelta(hours=1)),
    (3, 1, "1.91 m", 5, "b", T),
    (4, 1, "1.91M", 5, "c", T),
    (5, 1, "10.0m", 5, "", T),
    (6, 1, "2.0m", 1, "d", T),
    (8, 2, "2.0m", 9, "e", T),
    (7, 2, "2.0m", 7, "f", T),
]
SCHEMA = "put_id bigint, ID bigint, Height string, ttl bigint, label string, put_at timestamp"


def items(spark, rows):
    return keyed.apply_puts(spark.createDataFrame(rows, SCHEMA))


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_latest_put_wins_and_replaces_the_whole_item(spark):
    got = {(r.ID, r.Height): (r.put_id, r.ttl, r.label) for r in items(spark, PUTS).collect()}
    assert got[(1, "1.91m")] == (2, None, None)
    assert got[(2, "2.0m")] == (8, 9, "e")
    assert len(got) == 6


def test_order_and_replay_do_not_matter(spark):
    a = items(spark, PUTS)
    b = items(spark, list(reversed(PUTS)) + PUTS)
    assert as_set(a) == as_set(b)
    merged = keyed.apply_puts(spark.createDataFrame(PUTS[:3], SCHEMA), keyed.apply_puts(spark.createDataFrame(PUTS, SCHEMA)))
    assert as_set(merged) == as_set(a)


def test_lookup_scan_sort_expire(spark):
    cur = items(spark, PUTS)
    assert [r.put_id for r in keyed.lookup(cur, 1, "1.91m").collect()] == [2]
    assert {r.ID for r in keyed.scan_filter(cur, "2.0m").collect()} == {1, 2}
    order = [(r.Height, r.position) for r in keyed.sorted_partition(cur, 1).collect()]
    assert order == [("1.91 m", 1), ("1.91M", 2), ("1.91m", 3), ("10.0m", 4), ("2.0m", 5)]
    alive = {(r.ID, r.Height) for r in keyed.expire(cur, 6).collect()}
    assert alive == {(1, "1.91m"), (2, "2.0m")}


def test_item_store_versions(spark, scratch):
    store = keyed.ItemStore(spark, scratch)
    store.merge(spark.createDataFrame(PUTS[:4], SCHEMA))
    store.merge(spark.createDataFrame(PUTS[4:], SCHEMA))
    assert store.version() == 2
    assert as_set(store.current()) == as_set(items(spark, PUTS))
    store.replace(keyed.expire(store.current(), 6))
    assert {(r.ID, r.Height) for r in store.current().collect()} == {(1, "1.91m"), (2, "2.0m")}


def test_lookup_reads_one_bucket(spark, scratch):
    store = keyed.ItemStore(spark, scratch, snapshot_every=2)
    for part in (PUTS[:3], PUTS[3:6], PUTS[6:]):
        store.merge(spark.createDataFrame(part, SCHEMA))
    for key in {(p[1], p[2]) for p in PUTS} | {(9, "x")}:
        found = store.lookup(*key)
        assert as_set(found) == as_set(keyed.lookup(items(spark, PUTS), *key))
    plan = store.lookup(1, "2.0m")._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.splitlines() if "PartitionFilters" in x]
    assert len(scans) >= 2 and all(re.search(r"PartitionFilters: [^]]*\(bucket#\d+ = \d+\)", x) for x in scans), plan
    assert all("EqualTo(ID,1), EqualTo(Height,2.0m)" in x for x in scans)


def test_item_store_after_expiry(spark, scratch):
    store = keyed.ItemStore(spark, scratch)
    store.merge(spark.createDataFrame(PUTS, SCHEMA))
    store.replace(store.current().limit(0))
    assert store.current().count() == 0
    store.merge(spark.createDataFrame(PUTS[:1], SCHEMA))
    assert as_set(store.current()) == as_set(items(spark, PUTS[:1]))
    assert store.version() == 3


def test_history_gives_the_table_at_every_instant(spark, scratch):
    store = keyed.ItemStore(spark, scratch)
    # A late put, and one batch applied twice.
    for some in (PUTS[3:], PUTS[:3], PUTS[3:]):
        store.merge(spark.createDataFrame(some, SCHEMA))
    versions = store.versions()
    assert sorted(r.put_id for r in versions.collect()) == [1, 2, 3, 4, 5, 6, 8]
    for hours in (-1, 0, 0.5, 1, 2):
        instant = T + dt.timedelta(hours=hours)
        want = items(spark, [p for p in PUTS if p[5] <= instant])
        assert as_set(keyed.items_as_of(versions, instant)) == as_set(want)


def test_item_store_raises_when_storage_fails(spark):
    with pytest.raises(Exception, match="nosuchscheme"):
        keyed.ItemStore(spark, "nosuchscheme://bucket/items").current()


def test_expired_items_are_reported_once_also_after_a_restart(spark, scratch):
    from airledger.sources.tables import stream_table
    from airledger.streaming.expiry import read_expired, run_expiry

    day = lambda n: dt.datetime(2022, 1, n, tzinfo=dt.timezone.utc)
    seconds = lambda n: int((day(1) + dt.timedelta(days=n - 1)).timestamp())

    def arrive(number, rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part={number}")
        puts = stream_table(spark, f"{scratch}/in", spark.createDataFrame([], SCHEMA).schema)
        run_expiry(puts, f"{scratch}/out", f"{scratch}/checkpoint", delay="0 seconds").awaitTermination()
        return sorted(r.put_id for r in read_expired(spark, f"{scratch}/out").collect())

    first = [(1, 1, "a", seconds(3), None, day(1)), (2, 1, "b", None, "x", day(1)), (3, 1, "c", seconds(9), "x", day(1)), (4, 1, "d", seconds(2), "x", day(1))]
    assert arrive(1, first) == []
    # Time moves on to the fourth day; one item was renewed before it expired.
    assert arrive(2, [(5, 1, "d", seconds(20), "y", dt.datetime(2022, 1, 1, 12, tzinfo=dt.timezone.utc)), (6, 2, "z", None, None, day(4))]) == [1]
    assert arrive(3, [(7, 2, "z", seconds(5), None, day(10))]) == [1, 3, 7]
    assert arrive(4, [(8, 1, "a", seconds(40), None, day(30))]) == [1, 3, 5, 7]
