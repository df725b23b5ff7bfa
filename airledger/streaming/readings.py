"""Streaming reports over readings files as their lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.cities import with_city, with_reading
from airledger.operators.enrich import enrich_with_city
from airledger.streaming.sinks import read_upserts, write_batch

PM100 = "measurement_pm100Atmo"


def run_hourly_city_pm(readings: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Tumbling one-hour windows of PM100 per folder city; updated windows go to an upsert sink.

    No watermark: late lines update their window however late they are.
    """
    stats = (
        with_reading(with_city(readings))
        .groupBy("city", F.window("reading_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.avg(PM100).alias("avg_pm100"))
        .select("city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "avg_pm100")
    )
    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, bid, sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_city_pm(spark: SparkSession, sink: str) -> DataFrame:
    return read_upserts(
        spark,
        sink,
        "city string, window_start timestamp, window_end timestamp, lines bigint, avg_pm100 double",
        ["city", "window_start"],
    ).select("city", "window_start", "window_end", "lines", "avg_pm100")


def run_enrichment(
    readings: DataFrame, estimates: DataFrame, city: str, sink: str, checkpoint: str, available_now: bool = True
):
    """Append each arriving line with ``city``'s estimate of its file's folder date to a Parquet sink.

    The estimate table is static and size-checked before it is broadcast; the
    file sink with a checkpoint writes each line exactly once across restarts.
    """
    enriched = enrich_with_city(readings, estimates, city)
    writer = enriched.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
