"""Streaming jobs over the warehouse tables, each run until the table is consumed.

The tables are read as file streams; outputs and checkpoints live below
``target`` (by default a fresh folder under the session's checkpoint root),
and each job returns its sink's final contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.plans.common import REPORT_CITY, estimates, tables
from airledger.plans import duckdb_expressions as D
from airledger.schemas import ARRIVAL_MESSAGE, READINGS
from airledger.session import use_utc, work_path
from airledger.sources.tables import stream_table, table_path
from airledger.streaming import announced, arrivals, readings


_JUDGED = """
WITH m AS (SELECT DISTINCT ON (message_id) * FROM arrival_messages),
p AS (
  SELECT message_id, body, sent_at,
         CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.Records')) = 'ARRAY'
           AND json_array_length(json_extract(body, '$.Records')) > 0 END AS has_records,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Records[0].s3.object.key') END AS k,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Records[0].eventTime') END AS t
  FROM m
),
j AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(has_records, false) OR k IS NULL OR t IS NULL THEN 'malformed_body'
      WHEN NOT (starts_with(k, 'pollution/') OR starts_with(k, 'sensor/') OR starts_with(k, 'weather/'))
        THEN 'disallowed_prefix'
      WHEN NOT (regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}Z$')
                AND try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL) THEN 'bad_event_time'
    END AS reason,
    rpad(regexp_extract(t, '[.]([0-9]{1,6})Z$', 1), 6, '0') AS frac
  FROM p
)
"""

# DuckDB over the same tables: the ledger of accepted arrivals.
ARRIVAL_LEDGER_STREAM_SQL = _JUDGED + """
SELECT DISTINCT split_part(k, '/', -1) AS FileName,
       substr(t, 1, 19) || CASE WHEN frac = '000000' THEN '' ELSE '.' || frac END AS Timestamp,
       CAST(0 AS BIGINT) AS Status
FROM j WHERE reason IS NULL
"""

# DuckDB over the same tables: rejected notifications.
ARRIVAL_DEAD_LETTERS_SQL = _JUDGED + """
SELECT message_id, reason, body, sent_at FROM j WHERE reason IS NOT NULL
"""

# DuckDB over the same tables: one row per message id.
STREAM_MESSAGE_DEDUP_SQL = """
SELECT DISTINCT ON (message_id) message_id, body, sent_at FROM arrival_messages
"""

# DuckDB over the same tables: accepted arrivals per dataset and event-time hour.
STREAM_ARRIVALS_PER_HOUR_SQL = _JUDGED + """
SELECT split_part(k, '/', 1) AS dataset,
       date_trunc('hour', strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS window_start,
       count(*) AS arrivals
FROM j WHERE reason IS NULL GROUP BY 1, 2
"""

# DuckDB over the same tables: hourly PM100 per city.
STREAM_HOURLY_CITY_PM_SQL = f"""
WITH l AS (SELECT {D.folder_city('object_key')} AS city, date_trunc('hour', {D.reading_time('time_date')}) AS h,
                  measurement_pm100Atmo FROM pollution_readings)
SELECT city, h AS window_start, h + INTERVAL 1 HOUR AS window_end, count(*) AS lines,
       avg(measurement_pm100Atmo) AS avg_pm100
FROM l WHERE city IS NOT NULL AND h IS NOT NULL GROUP BY city, h
"""

# DuckDB over the same tables: streamed pollution lines with the Kyiv estimate.
STREAM_ENRICH_POLLUTION_SQL = "WITH " + D.KYIV_ESTIMATES + "," + D.enriched_lines("pollution_readings") + """
SELECT * FROM enriched
"""

# DuckDB over the same tables: the ledger of announced files once the listed ones are loaded.
LOAD_ANNOUNCED_FILES_SQL = _JUDGED + """,
announced AS (
  SELECT url_decode(replace(k, '+', ' ')) AS object_key, min(sent_at) AS first_sent FROM j WHERE reason IS NULL GROUP BY 1
),
counts AS (
  SELECT object_key, count(*) AS n FROM (
    SELECT object_key FROM pollution_readings UNION ALL SELECT object_key FROM weather_readings
    UNION ALL SELECT object_key FROM sensor_readings
  ) GROUP BY object_key
)
SELECT a.object_key, split_part(a.object_key, '/', 1) AS dataset, first_sent,
       CAST(l.object_key IS NOT NULL AS BIGINT) AS status,
       CASE WHEN l.object_key IS NULL THEN 0 ELSE coalesce(n, 0) END AS lines
FROM announced a LEFT JOIN landing_objects l USING (object_key) LEFT JOIN counts c USING (object_key)
"""

def _messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, table_path(root, "arrival_messages"), ARRIVAL_MESSAGE)


def _readings(spark: SparkSession, root: str, name: str) -> DataFrame:
    (static,) = tables(spark, root, name)
    return stream_table(spark, table_path(root, name), static.schema)


def _ledger(spark: SparkSession, root: str, target: str | None) -> arrivals.LedgerPaths:
    paths = arrivals.LedgerPaths.under(target or work_path(spark, "arrival-ledger"))
    arrivals.run_ledger(_messages(spark, root), paths).awaitTermination()
    return paths


def arrival_ledger_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The ledger of accepted file arrivals, keyed by file name and event time."""
    return arrivals.read_ledger(spark, _ledger(spark, root, target))


def arrival_dead_letters(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every rejected notification with its reason."""
    return arrivals.read_dead_letters(spark, _ledger(spark, root, target))


def stream_message_dedup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each queued message once."""
    base = target or work_path(spark, "message-dedup")
    arrivals.run_message_dedup(_messages(spark, root), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


def stream_arrivals_per_hour(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Accepted arrivals per dataset and event-time hour."""
    base = target or work_path(spark, "arrivals-per-hour")
    arrivals.run_hourly_arrivals(_messages(spark, root), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return arrivals.read_hourly_arrivals(spark, f"{base}/out")


def stream_hourly_city_pm(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Hourly PM100 per city over pollution lines as they arrive."""
    base = target or work_path(spark, "hourly-city-pm")
    lines = _readings(spark, root, "pollution_readings")
    readings.run_hourly_city_pm(lines, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return readings.read_hourly_city_pm(spark, f"{base}/out")


def stream_enrich_pollution(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Arriving pollution lines with the Kyiv estimate of their file's folder date."""
    base = target or work_path(spark, "stream-enrich")
    lines = _readings(spark, root, "pollution_readings")
    readings.run_enrichment(
        lines, estimates(spark, root), REPORT_CITY, f"{base}/out", f"{base}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{base}/out")


def load_announced_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The ledger of announced files, after the lines of all listed ones are loaded, each once over all runs."""
    target = target or work_path(spark, "announced-files")
    announced.run_announcements(_messages(spark, root), target).awaitTermination()
    listing, *lines = tables(spark, root, "landing_objects", *[f"{d}_readings" for d in READINGS])
    announced.load_announced(spark, listing, dict(zip(READINGS, lines)), target)
    return announced.read_file_ledger(spark, target)
