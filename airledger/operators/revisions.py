"""The daily report kept current while files arrive late, with each day's figure after every upload day.

Layout below the target folder: ``sums/run=<id>/`` (what a run's files add to each day), ``keys/run=<id>/`` and,
last, ``commits/run=<id>/``.  A run reads only files that no committed run has read, so runs that
stop or repeat change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.operators.daily import PM100, with_reading_day
from airledger.operators.incremental import commit, committed_runs, loaded_keys
from airledger.operators.joins import stored_side

SUMS = "date date, upload_date date, new_lines bigint, total double, measured bigint, run string"


def add_uploads(lines: DataFrame, listing: DataFrame, target: str) -> str | None:
    """Add the enriched lines of listed files not read before; returns the run id, or None when nothing is new."""
    spark = lines.sparkSession
    uploads = listing.select("object_key", F.to_date("last_modified").alias("upload_date"))
    new = stored_side(uploads.join(loaded_keys(spark, target), "object_key", "left_anti"), "new-uploads")
    if new.isEmpty():
        return None
    run = uuid.uuid4().hex
    product = F.col(PM100) * F.col("tourist_estimation")
    sums = with_reading_day(lines.join(new, "object_key")).groupBy("date", "upload_date").agg(
        F.count("*").alias("new_lines"), F.sum(product).alias("total"), F.count(product).alias("measured")
    )
    sums.write.parquet(f"{target}/sums/run={run}")
    new.select("object_key").write.parquet(f"{target}/keys/run={run}")
    commit(spark, target, run)
    return run


def report_revisions(spark: SparkSession, target: str) -> DataFrame:
    """Per day and upload day that added lines to it: the day's mean of PM100 × visitors so far, and whether it is the latest."""
    runs = spark.read.schema(SUMS).parquet(f"{target}/sums").join(committed_runs(spark, target), "run", "left_semi")
    days = runs.groupBy("date", "upload_date").agg(*[F.sum(c).alias(c) for c in ("new_lines", "total", "measured")])
    so_far = Window.partitionBy("date").orderBy("upload_date").rowsBetween(Window.unboundedPreceding, 0)
    last = F.max("upload_date").over(Window.partitionBy("date"))
    return days.select(
        "date",
        "upload_date",
        "new_lines",
        F.try_divide(F.sum("total").over(so_far), F.sum("measured").over(so_far)).alias("pollution_total_visitor"),
        (F.col("upload_date") == last).alias("latest"),
    )
