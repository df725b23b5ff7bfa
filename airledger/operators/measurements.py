"""The measures that the datasets share, in one table with one unit each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.devices import PM10, PM25, PM100, SENSOR_FAULT_VALUES, SENSOR_PM, SENTINELS

# Below this, a time said to be in nanoseconds is in microseconds by mistake.
LEAST_NANOS = 10**17


def measure_time(nanos: Column | str) -> Column:
    """Epoch nanoseconds, or microseconds where that is what they are, as a timestamp cut to whole microseconds."""
    nanos = F.col(nanos) if isinstance(nanos, str) else nanos
    micros = F.call_function("div", nanos - F.pmod(nanos, F.lit(1000)), F.lit(1000))
    return F.timestamp_micros(F.when(nanos < LEAST_NANOS, nanos).otherwise(micros))


def _particles(columns: tuple[str, ...], faults: tuple) -> dict[str, Column]:
    return {name: F.when(~F.col(c).isin(*faults), F.col(c)) for name, c in zip(("pm10", "pm25", "pm100"), columns)}


def shared_measures() -> dict[str, dict[str, Column]]:
    """Per dataset: measure and how it follows from a line, null for fault values; pressure is in hPa."""
    return {
        "pollution": _particles((PM10, PM25, PM100), SENTINELS),
        "weather": {m: F.col(f"weather_{m}") for m in ("temperature", "humidity", "pressure")},
        "sensor": _particles(SENSOR_PM, SENSOR_FAULT_VALUES)
        | {
            "temperature": F.col("bmp280Measurement_temperature"),
            "humidity": F.col("dht11Measurement_humidity"),
            "pressure": F.col("bmp280Measurement_pressure") / 100,
        },
    }


def harmonised(readings: dict[str, DataFrame], listing: DataFrame) -> DataFrame:
    """One value per dataset, device, time and measure, from the file uploaded last.

    Unlisted files come last, ties go to the later object key, then to the larger value.  Lines
    without a device or time, and missing and fault values, are left out.
    """
    uploads = listing.select("object_key", "last_modified")
    parts = []
    for dataset, measures in shared_measures().items():
        lines = readings[dataset].where(F.col("name").isNotNull() & F.col("time_nano").isNotNull())
        values = F.array(*[F.struct(F.lit(m).alias("measure"), c.cast("double").alias("value")) for m, c in measures.items()])
        time = measure_time("time_nano").alias("time")
        each = lines.select(F.lit(dataset).alias("dataset"), "name", time, "object_key", F.inline(values))
        parts.append(each.where("value IS NOT NULL"))
    values = reduce(DataFrame.unionByName, parts).join(uploads, "object_key", "left")
    latest = F.max(F.struct("last_modified", "object_key", "value")).alias("m")
    return values.groupBy("dataset", "name", "time", "measure").agg(latest).select("dataset", "name", "time", "measure", "m.value", "m.object_key")
