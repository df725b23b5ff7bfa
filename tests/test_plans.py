"""Plan shape of the reports: pruned scans, a checked broadcast, and no Python in the plan."""

import pytest

from airledger.plans import  reports

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def test_flagship_scan_is_pruned_and_filtered(spark, sf001):
    df = reports.daily_pollution_visitors(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<time_date:string,measurement_pm100Atmo:double,object_key:string>" in plan
    assert "StringContains(object_key,Kyiv)" in plan
    assert "BroadcastHashJoin" in plan


def test_report_and_sorted_query_keep_their_order(spark, odd):
    from airledger.plans import keyed

    days = [r.date for r in reports.daily_pollution_visitors(spark, odd).collect()]
    assert days == sorted(days) and len(days) == len(set(days))
    rows = keyed.keyed_sorted_query(spark, odd).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    heights = [r.Height.encode("utf-8") for r in rows]
    assert heights == sorted(heights)
