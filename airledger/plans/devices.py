"""Device-level jobs over pollution readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import devices, outliers
from airledger.plans.common import tables
from airledger.plans import duckdb_expressions as D


_TIMED = f"""
WITH ok AS (
  SELECT *, {D.reading_time('time_date')} AS rt FROM pollution_readings
  WHERE name IS NOT NULL AND {D.reading_time('time_date')} IS NOT NULL
)
"""

# DuckDB over the same tables: hourly statistics per device.
HOURLY_STATION_POLLUTION_SQL = _TIMED + """
SELECT name, date_trunc('hour', rt) AS hour, count(*) AS lines, avg(measurement_pm10Atmo) AS avg_pm10,
       avg(measurement_pm25Atmo) AS avg_pm25, avg(measurement_pm100Atmo) AS avg_pm100,
       max(measurement_pm100Atmo) AS max_pm100
FROM ok GROUP BY name, date_trunc('hour', rt)
"""

# DuckDB over the same tables: per device and UTC day of the epoch time.
STATION_DAILY_SUMMARY_SQL = f"""
SELECT name, {D.nanos_day('time_nano')} AS day, count(*) AS lines, count(measurement_pm100Atmo) AS pm100_lines,
       min(measurement_pm100Atmo) AS min_pm100, max(measurement_pm100Atmo) AS max_pm100,
       avg(measurement_pm100Atmo) AS avg_pm100
FROM pollution_readings WHERE name IS NOT NULL AND time_nano IS NOT NULL
GROUP BY name, {D.nanos_day('time_nano')}
"""

# DuckDB over the same tables: the latest line per device.
LATEST_READING_PER_DEVICE_SQL = """
SELECT name, time_nano, object_key, measurement_pm10Atmo, measurement_pm25Atmo, measurement_pm100Atmo FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY time_nano DESC, object_key DESC,
         measurement_pm100Atmo DESC NULLS LAST, measurement_pm10Atmo DESC NULLS LAST,
         measurement_pm25Atmo DESC NULLS LAST) AS rn
  FROM pollution_readings WHERE name IS NOT NULL AND time_nano IS NOT NULL
) WHERE rn = 1
"""

# DuckDB over the same tables: the device registry.
DEVICE_REGISTRY_SQL = f"""
WITH base AS (SELECT * FROM pollution_readings WHERE name IS NOT NULL),
s AS (SELECT name, count(*) AS lines, min({D.reading_time('time_date')}) AS first_seen,
             max({D.reading_time('time_date')}) AS last_seen FROM base GROUP BY name),
pc AS (SELECT name, location_latitude, location_longitude, count(*) AS n FROM base
       WHERE location_latitude IS NOT NULL AND location_longitude IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY n DESC, location_latitude,
                     location_longitude) AS rn FROM pc) WHERE rn = 1),
nc AS (SELECT name, location_name, count(*) AS n FROM base WHERE location_name IS NOT NULL GROUP BY 1, 2),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY n DESC,
                     location_name COLLATE "C") AS rn FROM nc) WHERE rn = 1)
SELECT s.name, s.lines, s.first_seen, s.last_seen, p.location_latitude, p.location_longitude, l.location_name
FROM s LEFT JOIN p ON p.name = s.name LEFT JOIN l ON l.name = s.name
"""

# DuckDB over the same tables: every sensor compared with every station, the nearest kept.
SENSOR_NEAREST_STATION_SQL = """
WITH lines AS (
  SELECT 's' AS kind, name, time_nano, location_latitude AS lat, location_longitude AS lon,
         nullif(nullif(pms7003Measurement_pm100Atmo, 0), 65535)::DOUBLE AS v FROM sensor_readings
  UNION ALL
  SELECT 'p', name, time_nano, location_latitude, location_longitude,
         nullif(nullif(measurement_pm100Atmo, -1), 9999) FROM pollution_readings
),
places AS (
  SELECT kind, name, lat, lon FROM lines WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY kind, name, lat, lon QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY count(*) DESC, lat, lon) = 1
),
pairs AS (
  SELECT s.name AS sensor, p.name AS station,
         12742 * asin(sqrt(least(1, pow(sin(radians(p.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.lon) / 2), 2)))) AS distance_km
  FROM places s, places p WHERE s.kind = 's' AND p.kind = 'p'
  QUALIFY row_number() OVER (PARTITION BY s.name ORDER BY distance_km, p.name COLLATE "C") = 1
),
hourly AS (
  SELECT kind, name, time_nano - ((time_nano % 3600000000000) + 3600000000000) % 3600000000000 AS hour, avg(v) AS v
  FROM lines WHERE name IS NOT NULL AND time_nano IS NOT NULL AND v IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT sensor, count(*) AS hours, avg(a.v - b.v) AS mean_difference
  FROM pairs JOIN hourly a ON a.kind = 's' AND a.name = sensor
  JOIN hourly b ON b.kind = 'p' AND b.name = station AND b.hour = a.hour GROUP BY sensor
)
SELECT sensor, station, distance_km, coalesce(hours, 0) AS hours, mean_difference FROM pairs LEFT JOIN compared USING (sensor)
"""

# DuckDB over the same tables: data-quality counts per device.
READINGS_NULL_RATES_BY_STATION_SQL = f"""
SELECT name, count(*) AS lines,
       count(*) FILTER (WHERE {D.reading_time('time_date')} IS NULL) AS bad_time,
       count(*) FILTER (WHERE measurement_pm10Atmo IS NULL) AS null_pm10,
       count(*) FILTER (WHERE measurement_pm25Atmo IS NULL) AS null_pm25,
       count(*) FILTER (WHERE measurement_pm100Atmo IS NULL) AS null_pm100,
       count(*) FILTER (WHERE location_latitude IS NULL OR location_longitude IS NULL) AS null_location,
       count(*) FILTER (WHERE coalesce(measurement_pm10Atmo IN (-1, 9999), false)
                           OR coalesce(measurement_pm25Atmo IN (-1, 9999), false)
                           OR coalesce(measurement_pm100Atmo IN (-1, 9999), false)) AS sentinel_pm
FROM pollution_readings GROUP BY name
"""

# DuckDB over the same tables: silent stretches of six hours or more.
STATION_HOURLY_GAPS_SQL = _TIMED + """,
h AS (SELECT DISTINCT name, date_trunc('hour', rt) AS hour FROM ok),
n AS (SELECT name, hour, lead(hour) OVER (PARTITION BY name ORDER BY hour) AS nxt FROM h)
SELECT name, hour + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(nxt) - epoch(hour)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM n WHERE nxt IS NOT NULL AND (epoch(nxt) - epoch(hour)) / 3600 - 1 >= 6
"""

# DuckDB over the same tables: activity sessions split by silences over three hours.
STATION_ACTIVITY_SESSIONS_SQL = _TIMED + """,
o AS (SELECT name, rt, lag(rt) OVER (PARTITION BY name ORDER BY rt) AS prev FROM ok),
m AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(rt) - epoch(prev) > 10800 THEN 1 ELSE 0 END)
               OVER (PARTITION BY name ORDER BY rt ROWS UNBOUNDED PRECEDING) AS s FROM o)
SELECT name, min(rt) AS session_start, max(rt) AS session_end, count(*) AS lines FROM m GROUP BY name, s
"""

# DuckDB over the same tables: hourly PM100 with short gaps filled linearly.
GAP_FILL_INTERPOLATION_SQL = _TIMED + """,
h AS (SELECT name, date_trunc('hour', rt) AS hour, avg(measurement_pm100Atmo) AS v FROM ok
      GROUP BY 1, 2 HAVING avg(measurement_pm100Atmo) IS NOT NULL),
n AS (SELECT *, lead(hour) OVER w AS h1, lead(v) OVER w AS v1 FROM h WINDOW w AS (PARTITION BY name ORDER BY hour)),
g AS (SELECT *, CAST((epoch(h1) - epoch(hour)) / 3600 AS BIGINT) AS steps FROM n WHERE h1 IS NOT NULL)
SELECT name, hour, v AS pm100, false AS filled FROM h
UNION ALL
SELECT name, hour + i * INTERVAL 1 HOUR, v + (v1 - v) * i / steps, true
FROM g, range(1, steps) t(i) WHERE steps >= 2 AND steps - 1 <= 6
"""

# DuckDB over the same tables: lines far from the device median in MADs.
PM_ANOMALY_FLAGS_SQL = """
WITH v AS (SELECT * FROM pollution_readings WHERE name IS NOT NULL AND measurement_pm100Atmo IS NOT NULL),
m AS (SELECT name, quantile_cont(measurement_pm100Atmo, 0.5) AS median FROM v GROUP BY name),
d AS (SELECT v.name, m.median, quantile_cont(abs(v.measurement_pm100Atmo - m.median), 0.5) AS mad
      FROM v JOIN m USING (name) GROUP BY v.name, m.median)
SELECT v.object_key, v.name, v.time_nano, v.measurement_pm100Atmo AS pm100, d.median, d.mad
FROM v JOIN d USING (name)
WHERE d.mad > 0 AND abs(v.measurement_pm100Atmo - d.median) > 5 * d.mad
"""

# DuckDB over the same tables: fault rates of the low-cost sensors.
SENSOR_FAULT_RATES_SQL = """
SELECT name, count(*) AS lines,
       count(*) FILTER (WHERE coalesce(pms7003Measurement_pm10Atmo IN (0, 65535), false)
                           OR coalesce(pms7003Measurement_pm25Atmo IN (0, 65535), false)
                           OR coalesce(pms7003Measurement_pm100Atmo IN (0, 65535), false)) AS fault_lines,
       count(*) FILTER (WHERE pms7003Measurement_pm10Atmo IS NULL OR pms7003Measurement_pm25Atmo IS NULL
                           OR pms7003Measurement_pm100Atmo IS NULL) AS missing_pm_lines,
       count(*) FILTER (WHERE dht11Measurement_humidity IS NULL) AS missing_humidity_lines,
       (count(*) FILTER (WHERE coalesce(pms7003Measurement_pm10Atmo IN (0, 65535), false)
                           OR coalesce(pms7003Measurement_pm25Atmo IN (0, 65535), false)
                           OR coalesce(pms7003Measurement_pm100Atmo IN (0, 65535), false))) / count(*) AS fault_share
FROM sensor_readings GROUP BY name
"""


def _pollution(spark: SparkSession, root: str) -> DataFrame:
    (p,) = tables(spark, root, "pollution_readings")
    return p


def hourly_station_pollution(spark: SparkSession, root: str) -> DataFrame:
    """Hourly particulate statistics per device."""
    return devices.hourly(_pollution(spark, root))


def station_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device and UTC day of the epoch time, the count and range of PM100."""
    return devices.daily_by_epoch(_pollution(spark, root))


def latest_reading_per_device(spark: SparkSession, root: str) -> DataFrame:
    """The most recent line of each device by epoch-nanosecond time."""
    return devices.latest(_pollution(spark, root))


def device_registry(spark: SparkSession, root: str) -> DataFrame:
    """Activity period, line count, usual coordinates and usual location name per device."""
    return devices.registry(_pollution(spark, root))


def readings_null_rates_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts per device."""
    return devices.null_rates(_pollution(spark, root))


def station_hourly_gaps(spark: SparkSession, root: str, min_hours: int = 6) -> DataFrame:
    """Stretches of at least ``min_hours`` silent hours inside each device's active period."""
    return devices.hourly_gaps(_pollution(spark, root), min_hours)


def station_activity_sessions(spark: SparkSession, root: str, gap_hours: int = 3) -> DataFrame:
    """Activity sessions per device, split by silences longer than ``gap_hours``."""
    return devices.activity_sessions(_pollution(spark, root), gap_hours)


def gap_fill_interpolation(spark: SparkSession, root: str, max_gap: int = 6) -> DataFrame:
    """Hourly PM100 per device with gaps of at most ``max_gap`` hours filled linearly."""
    return devices.gap_fill(_pollution(spark, root), max_gap)


def approx_distinct_devices_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct devices reporting each day."""
    return devices.approx_devices_per_day(_pollution(spark, root))


def approx_top_devices(spark: SparkSession, root: str) -> DataFrame:
    """The ten devices with the most lines."""
    return devices.top_devices(_pollution(spark, root), 10)


def iterative_outlier_clipping(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Per device, PM100 statistics after repeatedly dropping values beyond ``k`` σ."""
    return outliers.clip_iteratively(_pollution(spark, root), k)


def pm_anomaly_flags(spark: SparkSession, root: str, k: float = 5.0) -> DataFrame:
    """Lines whose PM100 lies more than ``k`` MADs from the device median."""
    return outliers.mad_flags(_pollution(spark, root), k)


def sensor_fault_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per low-cost sensor: lines, lines with fault values (0 or 65535) or missing readings, and the fault share."""
    (s,) = tables(spark, root, "sensor_readings")
    return devices.sensor_faults(s)


def sensor_nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """Each low-cost sensor beside its nearest pollution station, with their mean hourly difference in PM100."""
    sensors, pollution = tables(spark, root, "sensor_readings", "pollution_readings")
    return devices.nearest_station(sensors, pollution)
