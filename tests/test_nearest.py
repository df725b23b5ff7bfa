"""The nearest place against brute force; all places are made up here."""

import math
import random

from airledger.operators.nearest import nearest_place

SCHEMA = "name string, latitude double, longitude double"


def km(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 12742 * math.asin(math.sqrt(min(1, h)))


def check(spark, searches, places):
    got = {r["name"]: (r["place"], r["distance_km"]) for r in nearest_place(*[spark.createDataFrame(x, SCHEMA) for x in (searches, places)]).collect()}
    assert set(got) == {s[0] for s in searches if None not in s}
    for s in searches:
        if None not in s:
            best = min((km(s, p), p[0]) for p in places if None not in p)
            assert abs(got[s[0]][1] - best[0]) < 1e-6
            assert abs(km(s, next(p for p in places if p[0] == got[s[0]][0])) - best[0]) < 1e-6
    return got


def test_nearest_equals_brute_force(spark):
    draw = random.Random(1)
    anywhere = lambda name: (name, math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180))
    town = lambda name: (name, 50.4 + draw.gauss(0, 0.02), 30.5 + draw.gauss(0, 0.02))
    places = [anywhere(f"w{i}") for i in range(60)] + [town(f"t{i}") for i in range(300)] + [("n", None, 1.0)]
    searches = [anywhere(f"a{i}") for i in range(150)] + [town(f"b{i}") for i in range(80)] + [("x", 1.0, None)]
    check(spark, searches, places)


def test_date_line_poles_and_ties(spark):
    places = [("east", 10.0, 179.9), ("west", 10.0, -170.0), ("pole", 89.9, 10.0), ("b", 0.0, 0.0), ("a", 0.0, 0.0)]
    got = check(spark, [("line", 10.0, -179.9), ("north", 89.9, -170.0), ("same", 0.0, 0.0), ("far", -90.0, 0.0)], places)
    assert [got[k][0] for k in ("line", "north", "same")] == ["east", "pole", "a"] and got["same"][1] == 0
    assert nearest_place(spark.createDataFrame(places, SCHEMA), spark.createDataFrame([], SCHEMA)).count() == 0
