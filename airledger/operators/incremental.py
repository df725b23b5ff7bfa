"""Incremental loading of pollution files: each file's lines land exactly once.

Layout below the target folder:

- ``data/run=<id>/``: typed lines of the files a run loaded, with ``object_key``;
- ``keys/run=<id>/``: every key the run took on, lines or not;
- ``commits/run=<id>/``: one row, written last.

Readers only see runs that reached ``commits``.  A run that stops midway
leaves folders no reader looks at, and its files are still unloaded, so the
next run takes them again.  Targets are only ever appended to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from airledger.sources.storage import path_exists
from airledger.operators.load import typed_readings
from airledger.session import ensure_checkpoint_dir

LINE_COLUMNS = (
    "name",
    "time_nano",
    "time_date",
    "location_latitude",
    "location_longitude",
    "location_name",
    "measurement_pm10Atmo",
    "measurement_pm25Atmo",
    "measurement_pm100Atmo",
    "object_key",
)


def committed_runs(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target}/commits"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "run string")
    return spark.read.parquet(path).select("run").distinct()


def loaded_keys(spark: SparkSession, target: str) -> DataFrame:
    """Keys of all committed runs."""
    path = f"{target}/keys"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "object_key string")
    return spark.read.parquet(path).join(committed_runs(spark, target), "run", "left_semi").select("object_key")


LINES_SCHEMA = (
    "name string, time_nano bigint, time_date timestamp, location_latitude double, location_longitude double, "
    "location_name string, measurement_pm10Atmo double, measurement_pm25Atmo double, "
    "measurement_pm100Atmo double, object_key string"
)


def loaded_lines(spark: SparkSession, target: str) -> DataFrame:
    """The target's lines: those of committed runs only."""
    path = f"{target}/data"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LINES_SCHEMA)
    data = spark.read.parquet(path)
    return data.join(committed_runs(spark, target), "run", "left_semi").select(*LINE_COLUMNS)


def commit(spark: SparkSession, target: str, run: str) -> None:
    """Make a run's folders visible to readers."""
    spark.createDataFrame([(run,)], "run_id string").write.mode("overwrite").parquet(f"{target}/commits/run={run}")


def load_new_files(spark: SparkSession, listing: DataFrame, readings: DataFrame, target: str) -> str | None:
    """Load the lines of listed files not loaded before; returns the run id, or None when nothing is new."""
    new = listing.select("object_key").distinct().join(loaded_keys(spark, target), "object_key", "left_anti")
    ensure_checkpoint_dir(spark)
    new = new.checkpoint(eager=True)
    if new.limit(1).count() == 0:
        return None
    run = uuid.uuid4().hex
    lines = readings.join(new, "object_key", "left_semi")
    typed = typed_readings(lines.select(*LINE_COLUMNS), "pollution", keep=("object_key",))
    typed.write.mode("overwrite").parquet(f"{target}/data/run={run}")
    new.write.mode("overwrite").parquet(f"{target}/keys/run={run}")
    commit(spark, target, run)
    return run
