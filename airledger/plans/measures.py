"""Jobs that bring readings of several files or datasets together: one clean table, a map, a growing report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import measurements, pollution_map, revisions
from airledger.plans import duckdb_expressions as D
from airledger.plans.common import kyiv_report_lines, tables
from airledger.schemas import READINGS
from airledger.session import work_path

_PM = {"pm10": "pm10Atmo", "pm25": "pm25Atmo", "pm100": "pm100Atmo"}


def _measure(dataset: str, measure: str, value: str) -> str:
    columns = f"'{dataset}' AS dataset, name, time_nano, '{measure}' AS measure, CAST({value} AS DOUBLE) AS value, object_key"
    return f"SELECT {columns} FROM {dataset}_readings"


# DuckDB over the same tables: every shared measure once per device and time.
HARMONISED_MEASUREMENTS_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(
        [_measure("pollution", m, f"nullif(nullif(measurement_{c}, -1), 9999)") for m, c in _PM.items()]
        + [_measure("sensor", m, f"nullif(nullif(pms7003Measurement_{c}, 0), 65535)") for m, c in _PM.items()]
        + [_measure("weather", m, f"weather_{m}") for m in ("temperature", "humidity", "pressure")]
        + [
            _measure("sensor", "temperature", "bmp280Measurement_temperature"),
            _measure("sensor", "humidity", "dht11Measurement_humidity"),
            _measure("sensor", "pressure", "bmp280Measurement_pressure / 100"),
        ]
    )
    + """)
SELECT dataset, name, make_timestamp(CASE WHEN time_nano < 100000000000000000 THEN time_nano ELSE time_nano // 1000 END) AS time,
       measure, value, object_key
FROM v LEFT JOIN landing_objects USING (object_key) WHERE name IS NOT NULL AND time_nano IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, name, time, measure
                           ORDER BY last_modified DESC NULLS LAST, object_key COLLATE "C" DESC, value DESC) = 1
"""
)

# DuckDB over the same tables: every station with all grid points a few rows and columns around it.
DAILY_POLLUTION_MAP_SQL = f"""
WITH places AS (
  SELECT name, location_latitude AS lat, location_longitude AS lon FROM pollution_readings
  WHERE name IS NOT NULL AND location_latitude IS NOT NULL AND location_longitude IS NOT NULL
  GROUP BY name, lat, lon QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, lat, lon) = 1
),
near AS (
  SELECT name, round(lat * 10)::BIGINT + i AS lat_index, round(lon * 10)::BIGINT + j AS lon_index,
         12742 * asin(sqrt(pow(sin(radians(lat_index / 10 - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(lat_index / 10)) * pow(sin(radians(lon_index / 10 - lon) / 2), 2))) AS km
  FROM places, range(-4, 5) r(i), range(-9, 10) c(j)
),
daily AS (
  SELECT name, {D.reading_day('time_date')} AS date, avg(measurement_pm100Atmo) AS v FROM pollution_readings
  WHERE measurement_pm100Atmo NOT IN (-1, 9999) AND date IS NOT NULL GROUP BY name, date
)
SELECT date, lat_index, lon_index, count(*) AS stations, min(km) AS nearest_km,
       sum(v / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2)) AS pm100
FROM daily JOIN near USING (name) WHERE km <= 25 GROUP BY date, lat_index, lon_index
"""

# DuckDB over the same tables: the report's figure of each day after every upload day.
DAILY_REPORT_REVISIONS_SQL = "WITH " + D.KYIV_ESTIMATES + "," + D.enriched_lines("pollution_readings") + f""",
sums AS (
  SELECT {D.reading_day('time_date')} AS date, CAST(last_modified AS DATE) AS upload_date, count(*) AS new_lines,
         sum(measurement_pm100Atmo * tourist_estimation) AS total, count(measurement_pm100Atmo * tourist_estimation) AS n
  FROM enriched JOIN landing_objects USING (object_key)
  WHERE contains({D.location('object_key')}, 'Kyiv') AND {D.reading_day('time_date')} IS NOT NULL GROUP BY 1, 2
)
SELECT date, upload_date, new_lines,
       sum(total) OVER w / nullif(sum(n) OVER w, 0) AS pollution_total_visitor,
       upload_date = max(upload_date) OVER (PARTITION BY date) AS latest
FROM sums WINDOW w AS (PARTITION BY date ORDER BY upload_date)
"""


def harmonised_measurements(spark: SparkSession, root: str) -> DataFrame:
    """One value per device, time and measure, in the same units for all datasets and without fault values."""
    listing, *lines = tables(spark, root, "landing_objects", *[f"{d}_readings" for d in READINGS])
    return measurements.harmonised(dict(zip(READINGS, lines)), listing)


def daily_pollution_map(spark: SparkSession, root: str) -> DataFrame:
    """PM100 per day on the points of a grid that have stations around them."""
    (pollution,) = tables(spark, root, "pollution_readings")
    return pollution_map.daily_map(pollution)


def daily_report_revisions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The daily Kyiv report after every upload day; with a ``target`` of earlier runs, only new files are read."""
    (listing,) = tables(spark, root, "landing_objects")
    target = target or work_path(spark, "report-revisions")
    revisions.add_uploads(kyiv_report_lines(spark, root), listing, target)
    return revisions.report_revisions(spark, target)
