"""Per-device outlier statistics on PM100.

Lines are first reduced to (device, value, count): particulate readings take
few distinct values per device, so this compact table stands in for the
lines in every pass, and exact medians and moments come from it with
weighted built-in aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import stored_side

PM100 = "measurement_pm100Atmo"


def value_counts(readings: DataFrame) -> DataFrame:
    """(name, x, cnt): how often each non-null PM100 value occurs per named device."""
    return (
        readings.where(F.col("name").isNotNull() & F.col(PM100).isNotNull())
        .groupBy("name", F.col(PM100).alias("x"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def _moments(values: DataFrame) -> DataFrame:
    """Weighted count, mean and population standard deviation per device (two passes for accuracy)."""
    mean = values.groupBy("name").agg(
        F.sum("cnt").alias("n"), (F.sum(F.col("x") * F.col("cnt")) / F.sum("cnt")).alias("mean")
    )
    spread = (
        values.join(mean, "name")
        .groupBy("name", "n", "mean")
        .agg((F.sum(F.col("cnt") * (F.col("x") - F.col("mean")) ** 2) / F.first("n")).alias("var"))
    )
    return spread.select("name", "n", "mean", F.sqrt(F.greatest(F.col("var"), F.lit(0.0))).alias("std"))


def _clip_once(values: DataFrame, devices: DataFrame, k: float) -> DataFrame:
    """One pass over ``devices``: moments of the values from ``lo`` to ``hi`` (null: open), how many are dropped, what is left."""
    inside = (F.col("lo").isNull() | (F.col("x") >= F.col("lo"))) & (F.col("hi").isNull() | (F.col("x") <= F.col("hi")))
    kept = values.join(devices, "name").where(inside).select("name", "x", "cnt")
    far = F.abs(F.col("x") - F.col("mean")) > F.lit(k) * F.col("std")
    return (
        kept.join(_moments(kept), "name")
        .groupBy("name", F.col("n").alias("kept"), "mean", "std")
        .agg(
            F.sum(F.when(far, F.col("cnt")).otherwise(0)).alias("far"),
            F.min(F.when(~far, F.col("x"))).alias("lo"),
            F.max(F.when(~far, F.col("x"))).alias("hi"),
        )
        # The mean of equal values can miss them all by a rounding error; none is an outlier.
        .withColumn("dropping", F.when(F.col("lo").isNull(), 0).otherwise(F.col("far")))
        .drop("far")
    )


def clip_iteratively(readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Drop values farther than ``k`` σ from the mean, pass after pass, until a pass drops nothing.

    The values kept after a pass form one interval, so each device's state is
    just the smallest and the largest of them.  A device takes part only while
    it drops values, so the passes end.  Each pass aggregates the compact value table and is
    stored and read back: plans, and what the driver remembers of them, stay one pass long.
    """
    values = stored_side(value_counts(readings), "value-counts")
    devices = values.groupBy("name").agg(F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"))
    settled = []
    while not settled or not devices.isEmpty():
        done = stored_side(_clip_once(values, devices, k).withColumn("iterations", F.lit(len(settled) + 1).cast("long")), "clipped")
        settled.append(done.where("dropping = 0"))
        devices = done.where("dropping > 0").select("name", "lo", "hi")
    total = values.groupBy("name").agg(F.sum("cnt").alias("total"))
    return reduce(DataFrame.unionByName, settled).join(total, "name").select(
        "name",
        F.col("kept").cast("long").alias("kept"),
        (F.col("total") - F.col("kept")).cast("long").alias("dropped"),
        "mean",
        "std",
        "iterations",
    )


def mad_flags(readings: DataFrame, k: float = 5.0) -> DataFrame:
    """Lines whose PM100 lies more than ``k`` median absolute deviations from the device median."""
    values = value_counts(readings)
    med = values.groupBy("name").agg(F.percentile("x", 0.5, F.col("cnt")).alias("median"))
    mad = (
        values.join(med, "name")
        .groupBy("name", "median")
        .agg(F.percentile(F.abs(F.col("x") - F.col("median")), 0.5, F.col("cnt")).alias("mad"))
        .where(F.col("mad") > 0)
    )
    lines = readings.where(F.col("name").isNotNull() & F.col(PM100).isNotNull())
    return (
        lines.join(stored_side(mad, "device-medians"), "name")
        .where(F.abs(F.col(PM100) - F.col("median")) > F.lit(k) * F.col("mad"))
        .select("object_key", "name", "time_nano", F.col(PM100).alias("pm100"), "median", "mad")
    )
