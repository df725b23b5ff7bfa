"""Daily pollution over a grid of a tenth of a degree, estimated from the stations around each point."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.sphere import EARTH_KM, distance_km
from airledger.functions.time import reading_time
from airledger.operators.devices import PM100, SENTINELS, named, usual_coordinates
from airledger.operators.joins import stored_side


def points_around(places: DataFrame, km: float) -> DataFrame:
    """Grid points within ``km`` of each place (``name``, ``latitude``, ``longitude``), with their distance.

    Only the rows and columns of the grid that can be as near are looked at, across the date line too.
    """
    half = math.sin(km / 2 / EARTH_KM)
    reach = math.degrees(km / EARTH_KM) + 1e-9
    rows = F.sequence(F.ceil((F.col("latitude") - reach) * 10), F.floor((F.col("latitude") + reach) * 10))
    by_row = places.select("*", F.explode(rows).alias("lat_index")).where(F.col("lat_index").between(-900, 900))
    # The farthest meridian that a place on the row can have at this distance; all of them near a pole.
    narrow = F.sqrt(F.greatest(F.cos(F.radians("latitude")) * F.cos(F.radians(F.col("lat_index") / 10)), F.lit(1e-18)))
    aside = F.degrees(2 * F.asin(F.least(half / narrow, F.lit(1.0)))) + 1e-9
    first, last = F.ceil((F.col("longitude") - aside) * 10), F.floor((F.col("longitude") + aside) * 10)
    columns = F.sequence(first, F.least(last, first + 3599))
    points = by_row.where(last >= first).select("*", F.explode(columns).alias("column"))
    points = points.withColumn("lon_index", F.pmod(F.col("column") + 1800, F.lit(3600)) - 1800)
    away = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat_index") / 10, F.col("lon_index") / 10)
    return points.select("name", "lat_index", "lon_index", away.alias("km")).where(F.col("km") <= km)


def daily_map(pollution: DataFrame, km: float = 25.0, least_km: float = 0.1) -> DataFrame:
    """Per day and grid point with stations within ``km``: their number, the nearest one and the PM100 they suggest.

    Stations weigh by the inverse square of their distance, ``least_km`` at least.  A station's value is
    the mean of its lines of the day without fault values.
    """
    places = usual_coordinates(pollution).withColumnsRenamed({"location_latitude": "latitude", "location_longitude": "longitude"})
    near = stored_side(points_around(places, km), "map-points")
    good = named(pollution).where(F.col(PM100).isNotNull() & ~F.col(PM100).isin(*SENTINELS))
    day = F.to_date(reading_time("time_date")).alias("date")
    daily = good.groupBy("name", day).agg(F.avg(PM100).alias("value")).where("date IS NOT NULL")
    weight = 1 / F.pow(F.greatest("km", F.lit(least_km)), 2)
    return (
        daily.join(near, "name")
        .groupBy("date", "lat_index", "lon_index")
        .agg(
            F.count("*").alias("stations"),
            F.min("km").alias("nearest_km"),
            (F.sum(F.col("value") * weight) / F.sum(weight)).alias("pm100"),
        )
    )
