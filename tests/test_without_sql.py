"""Jobs without SQL, checked against brute force on the small tables or on constructed series."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from airledger.plans import devices


def pandas_table(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def strict_time(s):
    ok = s.str.len() == 19
    return pd.to_datetime(s.where(ok), format="%Y-%m-%d %H:%M:%S", errors="coerce")


def folder_city(keys):
    loc = keys.str.split("/").str[1]
    parts = loc.str.split(",")
    return parts.map(lambda p: p[-2].strip(" ") if isinstance(p, list) and len(p) >= 3 else None)


def test_approx_distinct_devices_within_five_percent(spark, sf001):
    p = pandas_table(sf001, "pollution_readings")
    p = p[p["name"].notna()].assign(t=strict_time(p["time_date"]))
    exact = p[p["t"].notna()].groupby(p["t"].dt.date)["name"].nunique()
    got = {r.date: r.devices_approx for r in devices.approx_distinct_devices_per_day(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_top_devices_bounds(spark, sf001):
    p = pandas_table(sf001, "pollution_readings")
    counts = p["name"].dropna().value_counts()
    total = counts.sum()
    tenth = counts.iloc[9]
    got = {r.name: r.lines_approx for r in devices.approx_top_devices(spark, sf001).collect()}
    assert len(got) == 10
    for name, c in counts.items():
        if c > tenth + 0.002 * total:
            assert name in got
    for name, v in got.items():
        assert abs(v - counts[name]) <= 0.001 * total
        assert counts[name] >= tenth - 0.002 * total
