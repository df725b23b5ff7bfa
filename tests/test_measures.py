"""The grid around stations and the growing report, on rows made up here."""

import datetime as dt
import math

from airledger.operators.pollution_map import points_around
from airledger.operators.revisions import add_uploads, report_revisions


def test_grid_points_across_the_date_line_and_at_the_pole(spark):
    places = [("line", 60.04, 179.97), ("pole", 89.93, 10.0), ("south", -33.3, -70.61)]
    got = {}
    for r in points_around(spark.createDataFrame(places, "name string, latitude double, longitude double"), 25.0).collect():
        got.setdefault(r["name"], {})[r["lat_index"], r["lon_index"]] = r["km"]
    for name, lat, lon in places:
        want = {}
        for i in range(max(-900, math.floor(lat * 10) - 4), min(900, math.ceil(lat * 10) + 4) + 1):
            for j in range(-1800, 1800):
                p, q = math.radians(lat), math.radians(i / 10)
                h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(j / 10 - lon) / 2) ** 2
                km = 12742 * math.asin(math.sqrt(h))
                if km <= 25:
                    want[i, j] = km
        assert set(got[name]) == set(want)
        assert all(abs(got[name][k] - km) < 1e-6 for k, km in want.items())


def test_revisions_are_the_same_at_once_or_day_by_day(spark, scratch):
    lines = spark.createDataFrame(
        [(f"k{i % 4}", f"2022-04-0{1 + i % 2} 10:00:00", float(i) if i % 5 else None, 10) for i in range(20)] + [("k9", "2022-04-01 10:00:00", 5.0, 1)],
        "object_key string, time_date string, measurement_pm100Atmo double, tourist_estimation bigint",
    )
    listing = spark.createDataFrame([(f"k{i}", dt.datetime(2022, 4, 2 + i // 2)) for i in range(4)], "object_key string, last_modified timestamp")
    assert add_uploads(lines, listing, f"{scratch}/once") and add_uploads(lines, listing, f"{scratch}/once") is None
    for day in (2, 3):
        add_uploads(lines, listing.where(f"last_modified < '2022-04-0{day + 1}'"), f"{scratch}/daily")
    rows = [sorted(map(tuple, report_revisions(spark, f"{scratch}/{x}").collect())) for x in ("once", "daily")]
    assert rows[0] == rows[1] and len(rows[0]) == 4 and [r[4] for r in rows[0]] == [False, True] * 2
