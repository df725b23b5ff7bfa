"""Daily pollution-and-visitor series and the readings taken from them.

``lines`` everywhere is enriched readings: the pollution columns with
``tourist_estimation``.  The day is the UTC date of the strict reading time;
lines whose time cannot be read are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.time import reading_time

PM100 = "measurement_pm100Atmo"


def with_reading_day(lines: DataFrame, name: str = "date") -> DataFrame:
    day = F.to_date(reading_time("time_date"))
    return lines.withColumn(name, day).where(F.col(name).isNotNull())


def pollution_visitors(lines: DataFrame, city: str, country: str) -> DataFrame:
    """Per day, the mean of PM100 × estimate, null products ignored; labelled and in date order."""
    return (
        with_reading_day(lines)
        .groupBy("date")
        .agg(F.avg(F.col(PM100) * F.col("tourist_estimation")).alias("pollution_total_visitor"))
        .select("date", F.lit(city).alias("city"), F.lit(country).alias("country"), "pollution_total_visitor")
        .orderBy(F.col("date").asc_nulls_last())
    )


def pm_vs_tourists(lines: DataFrame) -> DataFrame:
    """Per day, mean PM100 beside the day's largest file estimate."""
    return (
        with_reading_day(lines)
        .groupBy("date")
        .agg(
            F.avg(PM100).alias("avg_pm100"),
            F.max("tourist_estimation").alias("tourist_estimation"),
        )
    )


def _pearson(x: str, y: str):
    cov = F.covar_samp(x, y)
    return F.try_divide(cov, F.stddev_samp(x) * F.stddev_samp(y))


def correlation(daily: DataFrame, city: str) -> DataFrame:
    """Count, Pearson r, least-squares slope of PM100 on the estimate, and r squared."""
    pairs = daily.where(F.col("avg_pm100").isNotNull() & F.col("tourist_estimation").isNotNull()).select(
        F.col("tourist_estimation").cast("double").alias("x"), F.col("avg_pm100").alias("y")
    )
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        _pearson("x", "y").alias("r_raw"),
        F.try_divide(F.covar_samp("x", "y"), F.var_samp("x")).alias("slope_raw"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
    )
    r = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r_raw"))
    slope = F.when((F.col("n") >= 2) & (F.col("vx") > 0), F.col("slope_raw"))
    return stats.select(
        F.lit(city).alias("city"),
        F.col("n").cast("long").alias("n"),
        r.alias("r"),
        slope.alias("slope"),
        (r * r).alias("r2"),
    )


def before_after(series: DataFrame, cutoff: str, city: str, value: str = "pollution_total_visitor") -> DataFrame:
    """Mean and peak before and from ``cutoff``, the slope per day afterwards, and the ratio of means."""
    cut = F.to_date(F.lit(cutoff))
    v = F.col(value)
    days = F.datediff(F.col("date"), cut).cast("double")
    after = F.col("date") >= cut
    obs = series.where(v.isNotNull())
    stats = obs.agg(
        F.avg(F.when(~after, v)).alias("mean_before"),
        F.max(F.when(~after, v)).alias("peak_before"),
        F.avg(F.when(after, v)).alias("mean_after"),
        F.max(F.when(after, v)).alias("peak_after"),
        F.count(F.when(after, v)).alias("n_after"),
        F.try_divide(
            F.covar_samp(F.when(after, days), F.when(after, v)), F.var_samp(F.when(after, days))
        ).alias("slope"),
        F.var_samp(F.when(after, days)).alias("var_days"),
    )
    trend = F.when((F.col("n_after") >= 2) & (F.col("var_days") > 0), F.col("slope"))
    ratio = F.when(F.col("mean_before") != 0, F.try_divide(F.col("mean_after"), F.col("mean_before")))
    return stats.select(
        F.lit(city).alias("city"),
        "mean_before",
        "peak_before",
        "mean_after",
        "peak_after",
        trend.alias("trend_after"),
        ratio.alias("ratio_after_to_before"),
    )


def _series_long(daily: DataFrame) -> DataFrame:
    return daily.select(
        "date",
        F.col("avg_pm100").cast("double").alias("pm100"),
        F.col("tourist_estimation").cast("double").alias("estimate"),
    )


def unmatched_spikes(daily: DataFrame, ratio: float = 1.5) -> DataFrame:
    """Days when one series reaches ``ratio`` × its previous observation while the other does not rise.

    The previous observation is the value on the latest earlier day where the
    series is not null.  The daily series has one row per day, so ordering it
    in one window partition is bounded by the calendar.
    """
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    s = _series_long(daily)
    s = s.select(
        "date",
        "pm100",
        "estimate",
        F.last("pm100", ignorenulls=True).over(w).alias("pm100_prev"),
        F.last("estimate", ignorenulls=True).over(w).alias("estimate_prev"),
    )

    def spikes(name: str, other: str) -> DataFrame:
        v, p = F.col(name), F.col(f"{name}_prev")
        ov, op = F.col(other), F.col(f"{other}_prev")
        spike = v.isNotNull() & p.isNotNull() & (p > 0) & (v >= F.lit(ratio) * p)
        other_flat = ov.isNull() | op.isNull() | (ov <= op)
        return s.where(spike & other_flat).select(
            "date",
            F.lit(name).alias("series"),
            v.alias("value"),
            p.alias("previous"),
            (ov - op).alias("other_change"),
        )

    return spikes("pm100", "estimate").unionByName(spikes("estimate", "pm100"))


def flat_runs(daily: DataFrame, min_len: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_len`` consecutive non-null equal values per series; nulls are skipped."""
    s = _series_long(daily)
    long = s.select("date", F.expr("stack(2, 'pm100', pm100, 'estimate', estimate) as (series, value)")).where(
        F.col("value").isNotNull()
    )
    w = Window.partitionBy("series").orderBy("date")
    changed = F.when(F.lag("value").over(w) == F.col("value"), 0).otherwise(1)
    runs = long.withColumn("chg", changed).withColumn(
        "run", F.sum("chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        runs.groupBy("series", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.first("value").alias("value"),
            F.count(F.lit(1)).alias("n_days"),
        )
        .where(F.col("n_days") >= min_len)
        .select("series", "start_date", "end_date", "value", "n_days")
    )
