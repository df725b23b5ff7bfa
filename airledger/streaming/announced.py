"""Working off file announcements: each announced file's lines are loaded once, then its ledger entry is set to done.

Layout below the target folder:

- ``announced/``: keys named by accepted notifications, one folder per micro-batch;
- ``<dataset>/run=<id>/``: typed lines of the files that one run loaded;
- ``keys/run=<id>/`` and, last, ``commits/run=<id>/``: the run's ledger entries.

A run that stops after writing lines and before its entries leaves lines that no reader looks at,
and its files are loaded by the next run.  Files that are announced before they are listed stay
open and are tried again by every run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import keys as K
from airledger.operators import arrivals
from airledger.operators.incremental import commit, committed_runs, loaded_keys
from airledger.operators.joins import stored_side
from airledger.operators.load import typed_readings
from airledger.schemas import READINGS
from airledger.sources.storage import path_exists
from airledger.streaming.sinks import read_batches, write_batch

ANNOUNCED = "object_key string, dataset string, first_sent timestamp"


def announced_files(messages: DataFrame) -> DataFrame:
    """Per object key that accepted notifications name, form-decoded: its dataset and the earliest ``sent_at``."""
    judged = arrivals.judge(messages).where(F.col("reason").isNull())
    # A key that is not well encoded is taken as it stands, apart from its spaces.
    key = F.coalesce(K.form_decode("raw_key"), F.translate("raw_key", "+", " "))
    named = judged.select(key.alias("object_key"), "sent_at").withColumn("dataset", K.dataset_of("object_key"))
    return named.groupBy("object_key", "dataset").agg(F.min("sent_at").alias("first_sent"))


def run_announcements(messages: DataFrame, target: str, available_now: bool = True):
    """Start the stream that notes announced files; returns the streaming query."""

    def note(batch: DataFrame, batch_id: int) -> None:
        write_batch(announced_files(batch), batch_id, f"{target}/announced")

    writer = messages.writeStream.foreachBatch(note).option("checkpointLocation", f"{target}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_announced(spark: SparkSession, target: str) -> DataFrame:
    noted = read_batches(spark, f"{target}/announced", ANNOUNCED)
    return noted.groupBy("object_key", "dataset").agg(F.min("first_sent").alias("first_sent"))


def load_announced(spark: SparkSession, listing: DataFrame, readings: dict[str, DataFrame], target: str) -> str | None:
    """Load announced files that are listed and not loaded yet; returns the run id, or None if there are none.

    ``readings`` gives each dataset's lines with the ``object_key`` of their file.  A file without lines
    counts as loaded.
    """
    open_files = read_announced(spark, target).join(loaded_keys(spark, target), "object_key", "left_anti")
    new = stored_side(open_files.join(listing.select("object_key"), "object_key", "left_semi"), "announced-files")
    if new.isEmpty():
        return None
    run = uuid.uuid4().hex
    counts = None
    for dataset, lines in readings.items():
        wanted = lines.join(new.where(F.col("dataset") == dataset).select("object_key"), "object_key", "left_semi")
        path = f"{target}/{dataset}/run={run}"
        typed_readings(wanted.select(*lines.columns), dataset, keep=("object_key",)).write.parquet(path)
        written = spark.read.schema("object_key string").parquet(path).groupBy("object_key").agg(F.count("*").alias("lines"))
        counts = written if counts is None else counts.unionByName(written)
    entries = new.select("object_key").join(counts, "object_key", "left").fillna(0, ["lines"])
    entries.write.parquet(f"{target}/keys/run={run}")
    commit(spark, target, run)
    return run


def loaded_lines(spark: SparkSession, target: str, dataset: str) -> DataFrame:
    """Typed lines of a dataset's loaded files, with their ``object_key``."""
    path = f"{target}/{dataset}"
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], READINGS[dataset]).withColumn("object_key", F.lit(None).cast("string"))
        return typed_readings(empty, dataset, keep=("object_key",))
    return spark.read.parquet(path).join(committed_runs(spark, target), "run", "left_semi").drop("run")


def read_file_ledger(spark: SparkSession, target: str) -> DataFrame:
    """One row per announced file: ``object_key``, ``dataset``, ``first_sent``, ``status`` (1 when loaded) and ``lines``."""
    announced = read_announced(spark, target)
    if path_exists(spark, f"{target}/keys"):
        done = spark.read.parquet(f"{target}/keys").join(committed_runs(spark, target), "run", "left_semi")
        announced = announced.join(done.select("object_key", "lines"), "object_key", "left")
    else:
        announced = announced.withColumn("lines", F.lit(None).cast("bigint"))
    return announced.select(
        "object_key",
        "dataset",
        "first_sent",
        F.col("lines").isNotNull().cast("bigint").alias("status"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )
