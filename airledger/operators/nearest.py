"""The nearest of many places to each of many others, without comparing all with all.

Places lie on a sphere inside a cube, which is cut into ever smaller cells.  A search keeps the
cells that can still hold the nearest place: those whose closest corner is no farther than
some place already known.  With each level the kept cells are replaced by the occupied
ones inside them, so only a few cells per search are ever looked at.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.sphere import direction, distance_km
from airledger.operators.joins import stored_side

AXES = ("x", "y", "z")
# Every level halves a cell's edges twice; the last cells are about 200 m wide.
LEVELS = range(2, 17, 2)
# More than the rounding of a distance, and less than a micrometre on the earth.
SLACK = 1e-14


def _cell(at: Column, level: int) -> list[Column]:
    """The cell of a level that holds a place, as three numbers ``cx``, ``cy`` and ``cz``."""
    cells = 2**level
    return [F.least(F.floor((at[a] + 1) * (cells / 2)), F.lit(cells - 1)).cast("int").alias(f"c{a}") for a in AXES]


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def nearest_place(searches: DataFrame, places: DataFrame) -> DataFrame:
    """For each row of ``searches`` the nearest of ``places`` by great-circle distance; ties go to the smaller name.

    Both have ``name``, ``latitude`` and ``longitude``.  Returns ``name``, ``place`` and ``distance_km``; nothing
    if there are no places.  Rows without a place are left out.
    """
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    spots = places.where(known).groupBy("latitude", "longitude").agg(F.min("name").alias("place"))
    spots = stored_side(spots.withColumn("at", direction(F.col("latitude"), F.col("longitude"))), "places")
    asked = searches.where(known).select("latitude", "longitude").distinct()
    asked = asked.withColumn("at", direction(F.col("latitude"), F.col("longitude")))

    each = Window.partitionBy("latitude", "longitude")
    inside = F.array(*[F.struct(*[F.lit(v).alias(a) for a, v in zip(AXES, s)]) for s in itertools.product(range(4), repeat=3)])
    open_cells = asked.select("*", *[F.lit(0).alias(f"c{a}") for a in AXES], F.lit(2.0).alias("best"))
    for level in LEVELS:
        width = 2.0 ** (1 - level)
        parts = open_cells.withColumn("i", F.explode(inside))
        parts = parts.select("latitude", "longitude", "at", "best", *[(F.col(f"c{a}") * 4 + F.col("i")[a]).alias(f"c{a}") for a in AXES])
        gaps = []
        for a in AXES:
            low = F.col(f"c{a}") * width - 1
            gaps.append(F.greatest(low - F.col("at")[a], F.col("at")[a] - (low + width), F.lit(0.0)))
        parts = parts.withColumn("gap", _length(gaps)).where(F.col("gap") <= F.col("best") + SLACK)
        # One place of each occupied cell shows how near the nearest is at least.
        cells = spots.groupBy(*_cell(F.col("at"), level)).agg(F.min("at").alias("one"))
        reached = parts.join(cells, [f"c{a}" for a in AXES])
        away = _length([F.col("one")[a] - F.col("at")[a] for a in AXES])
        open_cells = reached.withColumn("best", F.least("best", F.min(away).over(each))).where(F.col("gap") <= F.col("best") + SLACK)
        open_cells = open_cells.drop("gap", "one")
    last = spots.select(*_cell(F.col("at"), LEVELS[-1]), F.struct("latitude", "longitude", "place").alias("spot"))
    met = open_cells.join(last, [f"c{a}" for a in AXES])
    away = distance_km(F.col("latitude"), F.col("longitude"), F.col("spot.latitude"), F.col("spot.longitude"))
    found = met.groupBy("latitude", "longitude").agg(F.min(F.struct(away.alias("distance_km"), F.col("spot.place").alias("place"))).alias("m"))
    return searches.join(found, ["latitude", "longitude"]).select("name", "m.place", "m.distance_km")
