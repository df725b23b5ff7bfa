"""Data-quality jobs over readings and the landing listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import quality
from airledger.plans.common import tables
from airledger.plans import duckdb_expressions as D


# DuckDB over the same tables: lines and files per dataset.
LOADED_ROW_COUNTS_SQL = """
SELECT 'pollution' AS dataset, count(*) AS lines, count(DISTINCT object_key) AS files FROM pollution_readings
UNION ALL SELECT 'weather', count(*), count(DISTINCT object_key) FROM weather_readings
UNION ALL SELECT 'sensor', count(*), count(DISTINCT object_key) FROM sensor_readings
"""

# DuckDB over the same tables: listed readings files and the lines read from them.
FILE_LINE_COUNTS_SQL = """
WITH c AS (
  SELECT 'pollution' AS dataset, object_key, count(*) AS n FROM pollution_readings GROUP BY 2
  UNION ALL SELECT 'weather', object_key, count(*) FROM weather_readings GROUP BY 2
  UNION ALL SELECT 'sensor', object_key, count(*) FROM sensor_readings GROUP BY 2
)
SELECT l.object_key, split_part(l.object_key, '/', 1) AS dataset, l.size_bytes, coalesce(c.n, 0) AS lines
FROM landing_objects l LEFT JOIN c ON c.object_key = l.object_key AND c.dataset = split_part(l.object_key, '/', 1)
WHERE (starts_with(l.object_key, 'pollution/') OR starts_with(l.object_key, 'weather/')
       OR starts_with(l.object_key, 'sensor/'))
  AND NOT suffix(l.object_key, '/') AND NOT suffix(l.object_key, '_enriched')
"""

# DuckDB over the same tables: files with repeated identical lines.
DUPLICATE_LINES_REPORT_SQL = """
WITH g AS (SELECT object_key, count(*) AS c FROM pollution_readings GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT object_key, sum(c) AS lines, count(*) AS distinct_lines, sum(c) - count(*) AS extra_copies
FROM g GROUP BY object_key HAVING sum(c) - count(*) > 0
""".replace(
    "GROUP BY ALL_COLUMNS_PLACEHOLDER",
    "GROUP BY name, time_nano, time_date, location_latitude, location_longitude, location_name, "
    "measurement_pm10Atmo, measurement_pm25Atmo, measurement_pm100Atmo, object_key",
)

# DuckDB over the same tables: lines filed after their reading day.
LATE_ROWS_REPORT_SQL = f"""
WITH l AS (SELECT object_key, name, {D.reading_time('time_date')} AS reading_time,
                  {D.folder_date('object_key')} AS folder_date FROM pollution_readings)
SELECT object_key, name, reading_time, folder_date, CAST(folder_date - CAST(reading_time AS DATE) AS BIGINT) AS days_late
FROM l WHERE reading_time IS NOT NULL AND folder_date > CAST(reading_time AS DATE)
"""

# DuckDB over the same tables: late lines per city and reading month.
LATE_SHARE_BY_CITY_SQL = f"""
WITH l AS (
  SELECT {D.folder_city('object_key')} AS city, {D.reading_time('time_date')} AS rt,
         {D.folder_date('object_key')} AS folder_date
  FROM pollution_readings
)
SELECT city, CAST(date_trunc('month', rt) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE folder_date > CAST(rt AS DATE)) AS late_lines,
       count(*) FILTER (WHERE folder_date > CAST(rt AS DATE)) / count(*) AS late_share
FROM l WHERE rt IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2
"""


def _readings(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    p, w, s = tables(spark, root, "pollution_readings", "weather_readings", "sensor_readings")
    return {"pollution": p, "weather": w, "sensor": s}


def loaded_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and files per readings dataset."""
    return quality.line_counts(_readings(spark, root))


def file_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every listed readings file with its size and the lines read from it."""
    (listing,) = tables(spark, root, "landing_objects")
    return quality.file_line_counts(listing, _readings(spark, root))


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Pollution files holding repeated identical lines."""
    (p,) = tables(spark, root, "pollution_readings")
    return quality.duplicate_lines(p)


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Pollution lines filed in a folder dated after their reading day."""
    (p,) = tables(spark, root, "pollution_readings")
    return quality.late_lines(p)


def late_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city and month, the share of pollution lines filed in a folder dated after their reading day."""
    (p,) = tables(spark, root, "pollution_readings")
    return quality.late_share_by_city(p)
