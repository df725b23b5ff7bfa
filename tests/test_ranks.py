"""Positions found by several tasks, and whole JSON texts; all rows are made up here."""

import random

import pytest
from pyspark.sql import functions as F

from airledger.functions.json import json_object
from airledger.operators import keyed
from airledger.operators.ranks import with_position, with_running_count
from airledger.schemas import ESTIMATE_BODY, NOTIFICATION_BODY


@pytest.fixture()
def no_merged_tasks(spark):
    """Small results stay dealt out over several tasks, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_positions_equal_a_sort(spark, no_merged_tasks):
    draw = random.Random(1)
    rows = [(draw.choice(["a", "a", "a", "b", None, "c"]), None if i % 50 == 0 else draw.randint(0, 10**6), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, o long, position_of int")
    got = with_position(df, ["g"], ["o", "position_of"], "at").collect()
    want = {}
    for g in {r[0] for r in rows}:
        some = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        want |= {r[2]: i + 1 for i, r in enumerate(some)}
    assert {r["position_of"]: r["at"] for r in got} == want
    counted = with_running_count(df.withColumn("odd", F.col("position_of") % 2 == 1), ["g"], ["o", "position_of"], "odd", "n").collect()
    by_place = {(r["g"], want[r["position_of"]]): r for r in counted}
    for (g, at), r in by_place.items():
        assert r["n"] == (by_place[g, at - 1]["n"] if at > 1 else 0) + r["odd"]
    assert with_position(df.limit(0), ["g"], ["o"]).count() == 0
    assert sorted(r["position"] for r in with_position(df, [], ["o"]).collect()) == list(range(1, 3001))


def test_one_partition_key_is_ranked_by_several_tasks(spark, no_merged_tasks):
    puts = spark.range(4000).select(
        F.lit(1).cast("long").alias("ID"), F.sha2(F.col("id").cast("string"), 256).alias("Height"),
        F.lit(None).cast("long").alias("ttl"), F.lit("x").alias("label"), F.current_timestamp().alias("put_at"), F.col("id").alias("put_id"),
    )
    ranked = with_position(keyed.apply_puts(puts), ["ID"], ["Height"])
    tasks = ranked.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1
    assert [r.Height for r in keyed.sorted_partition(keyed.apply_puts(puts), 1).collect()] == sorted(r.Height for r in puts.collect())


def test_key_filters_reach_the_scan(spark, scratch):
    spark.createDataFrame([(1, 1, "a", None, None, None)], "put_id long, ID long, Height string, ttl long, label string, put_at timestamp").write.parquet(f"{scratch}/puts")
    items = keyed.apply_puts(spark.read.parquet(f"{scratch}/puts"))
    plan = keyed.lookup(items, 1, "a")._jdf.queryExecution().executedPlan().toString()
    pushed = next(x for x in plan.splitlines() if "PushedFilters" in x)
    assert "EqualTo(ID,1)" in pushed and "EqualTo(Height,a)" in pushed


@pytest.mark.parametrize("end", ["", " \n", "]", "] text", " text", "}", ",", ',"x"', '],["x"', ', {"Records": []}', '"]', ',"'])
def test_only_whole_json_is_read(spark, end):
    bodies = ['{"Records": [{"eventTime": "t", "s3": {"object": {"key": "k, \\"q\\" ]"}}}]}' + end, '{"info": [{"name": "a", "estimated_no_people": 1}]}' + end]
    df = spark.createDataFrame([tuple(bodies)], "n string, e string")
    got = df.select(json_object("n", NOTIFICATION_BODY).alias("n"), json_object("e", ESTIMATE_BODY).alias("e")).first()
    if end.strip():
        assert got["n"] is None and got["e"] is None
    else:
        assert got["n"]["Records"][0]["s3"]["object"]["key"] == 'k, "q" ]' and got["e"]["info"][0]["estimated_no_people"] == 1
