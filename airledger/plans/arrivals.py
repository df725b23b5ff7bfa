"""Batch jobs matching arrival notifications against the landing listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import arrivals
from airledger.plans.common import tables


_DECODED = """
WITH m AS (SELECT DISTINCT ON (message_id) * FROM arrival_messages),
k AS (
  SELECT message_id, sent_at,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Records[0].s3.object.key') END AS raw_key,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Records[0].eventTime') END AS event_time
  FROM m
),
d AS (SELECT message_id, sent_at, event_time, url_decode(replace(raw_key, '+', ' ')) AS decoded_key
      FROM k WHERE raw_key IS NOT NULL)
"""

# DuckDB over the same tables: seconds from upload to notification.
ARRIVAL_LATENCY_SQL = _DECODED + """
SELECT d.message_id, l.object_key, l.last_modified, d.sent_at,
       (epoch_us(d.sent_at) - epoch_us(l.last_modified)) / 1000000.0 AS latency_seconds
FROM d JOIN landing_objects l ON l.object_key = d.decoded_key
"""

# DuckDB over the same tables: listed objects never announced.
OBJECTS_WITHOUT_NOTIFICATION_SQL = _DECODED + """
SELECT object_key, size_bytes, last_modified FROM landing_objects
WHERE object_key NOT IN (SELECT decoded_key FROM d WHERE decoded_key IS NOT NULL)
"""

# DuckDB over the same tables: notifications of objects not listed.
NOTIFICATIONS_WITHOUT_OBJECT_SQL = _DECODED + """
SELECT message_id, decoded_key, event_time, sent_at FROM d
WHERE decoded_key NOT IN (SELECT object_key FROM landing_objects)
"""

# DuckDB over the same tables: notification delays per dataset and upload month.
ARRIVAL_DELAY_BY_DATASET_SQL = _DECODED + """,
lat AS (
  SELECT l.object_key, l.last_modified, (epoch_us(d.sent_at) - epoch_us(l.last_modified)) / 1000000.0 AS s
  FROM d JOIN landing_objects l ON l.object_key = d.decoded_key
)
SELECT split_part(object_key, '/', 1) AS dataset, CAST(date_trunc('month', last_modified) AS DATE) AS month,
       count(*) AS notifications, avg(s) AS avg_delay_seconds, max(s) AS max_delay_seconds,
       count(*) FILTER (WHERE s > 3600) AS late_notifications, count(*) FILTER (WHERE s > 3600) / count(*) AS late_share
FROM lat GROUP BY 1, 2
"""


def arrival_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from each object's upload to its notification."""
    m, listing = tables(spark, root, "arrival_messages", "landing_objects")
    return arrivals.latency(m, listing)


def objects_without_notification(spark: SparkSession, root: str) -> DataFrame:
    """Listed objects that no notification announced."""
    m, listing = tables(spark, root, "arrival_messages", "landing_objects")
    return arrivals.unannounced(listing, m)


def notifications_without_object(spark: SparkSession, root: str) -> DataFrame:
    """Notifications whose object is absent from the listing."""
    m, listing = tables(spark, root, "arrival_messages", "landing_objects")
    return arrivals.orphans(m, listing)


def arrival_delay_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and upload month: how long notifications trail uploads, and the share over an hour."""
    m, listing = tables(spark, root, "arrival_messages", "landing_objects")
    return arrivals.delay_by_dataset(m, listing)
