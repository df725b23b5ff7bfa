"""Object-created notifications: parsing, acceptance and matching against the listing.

A notification body is JSON with a ``Records`` array; only the first record's
object key and event time are read.  Keys arrive form-encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import keys as K
from airledger.functions import time as T
from airledger.functions.json import json_object
from airledger.schemas import LEDGER_DATASETS, NOTIFICATION_BODY


def parse_notifications(messages: DataFrame, all_records: bool = False) -> DataFrame:
    """Adds ``raw_key`` and ``event_time_text`` of the first record (null when absent) and ``has_records``.

    With ``all_records`` every inner record gives its own row instead, and a
    body without records still gives one row.
    """
    body = json_object("body", NOTIFICATION_BODY)
    parsed = messages.withColumn("_b", body).withColumn(
        "has_records", F.coalesce(F.size(F.col("_b.Records")) > 0, F.lit(False))
    )
    if all_records:
        parsed = parsed.withColumn("_r", F.explode_outer(F.col("_b.Records")))
    else:
        parsed = parsed.withColumn("_r", F.try_element_at(F.col("_b.Records"), F.lit(1)))
    return (
        parsed.withColumn("raw_key", F.col("_r.s3.object.key"))
        .withColumn("event_time_text", F.col("_r.eventTime"))
        .drop("_b", "_r")
    )


def judge(messages: DataFrame, datasets=LEDGER_DATASETS, all_records: bool = False) -> DataFrame:
    """Adds ``reason``: null when accepted, else the first of malformed_body, disallowed_prefix, bad_event_time."""
    p = parse_notifications(messages, all_records)
    allowed = F.lit(False)
    for d in datasets:
        allowed = allowed | F.col("raw_key").startswith(f"{d}/")
    malformed = ~F.col("has_records") | F.col("raw_key").isNull() | F.col("event_time_text").isNull()
    reason = (
        F.when(malformed, "malformed_body")
        .when(~allowed, "disallowed_prefix")
        .when(~T.event_time_valid("event_time_text"), "bad_event_time")
    )
    return p.withColumn("reason", reason)


def ledger_rows(judged: DataFrame) -> DataFrame:
    """Accepted notifications as ledger items (FileName, Timestamp, Status = 0)."""
    return judged.where(F.col("reason").isNull()).select(
        K.file_name("raw_key").alias("FileName"),
        T.event_time_text("event_time_text").alias("Timestamp"),
        F.lit(0).cast("long").alias("Status"),
    )


def dead_letters(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select("message_id", "reason", "body", "sent_at")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id; repeated deliveries are identical rows."""
    return messages.dropDuplicates(["message_id"])


def decoded_keys(messages: DataFrame) -> DataFrame:
    """Distinct messages with ``decoded_key`` and ``event_time`` of the first record; no key, no row.

    Deliveries of one message id are identical rows, so bodies are parsed
    first and the repeats collapse with a hash aggregate over the few
    extracted columns rather than a sort over whole bodies.
    """
    p = parse_notifications(messages)
    return (
        p.withColumn("decoded_key", K.form_decode("raw_key"))
        .where(F.col("decoded_key").isNotNull())
        .select("message_id", "decoded_key", F.col("event_time_text").alias("event_time"), "sent_at")
        .distinct()
    )


def latency(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """Seconds from an object's upload to each notification naming it."""
    m = decoded_keys(messages)
    lst = listing.select("object_key", "last_modified")
    seconds = (F.unix_micros("sent_at") - F.unix_micros("last_modified")) / F.lit(1_000_000.0)
    return m.join(lst, m.decoded_key == lst.object_key, "inner").select(
        "message_id", "object_key", "last_modified", "sent_at", seconds.alias("latency_seconds")
    )


def unannounced(listing: DataFrame, messages: DataFrame) -> DataFrame:
    """Listed objects that no notification names."""
    keys = decoded_keys(messages).select(F.col("decoded_key").alias("object_key"))
    return listing.join(keys, "object_key", "left_anti").select("object_key", "size_bytes", "last_modified")


def orphans(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """Notifications whose object is not in the listing."""
    m = decoded_keys(messages)
    return m.join(listing.select(F.col("object_key").alias("decoded_key")), "decoded_key", "left_anti").select(
        "message_id", "decoded_key", "event_time", "sent_at"
    )


def delay_by_dataset(messages: DataFrame, listing: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per dataset and month of upload: notifications of listed objects, mean and largest delay, share late."""
    lat = latency(messages, listing)
    late = F.when(F.col("latency_seconds") > late_after_seconds, 1).otherwise(0)
    return (
        lat.groupBy(K.dataset_of("object_key").alias("dataset"), F.trunc("last_modified", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("notifications"),
            F.avg("latency_seconds").alias("avg_delay_seconds"),
            F.max("latency_seconds").alias("max_delay_seconds"),
            F.sum(late).cast("long").alias("late_notifications"),
        )
        .withColumn("late_share", F.col("late_notifications") / F.col("notifications"))
    )
