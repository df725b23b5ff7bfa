"""Landing CSV files read with Spark's CSV source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airledger.operators.joins import stored_side
from airledger.schemas import READINGS


def scan_readings(spark: SparkSession, dataset: str, root: str, strict: bool = False) -> DataFrame:
    """Every CSV file below ``root`` bound by position to the dataset's fixed columns.

    Headers are skipped, not matched; missing or mistyped fields become null.
    ``strict`` fails instead, on any field that does not fit.  Enrichment
    outputs (``*_enriched``) are never read back as raw readings.  Adds
    ``object_key``, the file path relative to ``root``.
    """
    reader = (
        spark.read.schema(READINGS[dataset])
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("enforceSchema", not strict)
    )
    df = reader.csv(root)
    return with_object_key(df, root).where(~F.col("object_key").endswith("_enriched"))


def with_object_key(df: DataFrame, root: str) -> DataFrame:
    """Adds ``object_key``: the source file's path below ``root``, percent-decoded."""
    base = root.split("://", 1)[-1].rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" not in root and not root.startswith("file:"):
        base = os.path.abspath(base)
    path = F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    pos = F.instr(path, base + "/")
    key = F.when(pos > 0, F.substr(path, pos + F.lit(len(base) + 1)))
    return df.withColumn("object_key", key)


def scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header and types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def scan_tolerant(spark: SparkSession, dataset: str, root: str) -> DataFrame:
    """Readings files below ``root`` as text under the dataset's column names, whole bad files skipped.

    A file is skipped when it is empty, is not valid UTF-8, or has a row with
    more fields than the dataset has columns; short rows are padded with
    nulls.  Values stay text, as written.  Adds ``object_key``.  Validity is
    decided per file with two scans (parsed rows and raw bytes) and an
    anti-join, so no file is ever held whole in one place.
    """
    names = [f.name for f in READINGS[dataset].fields]
    schema = StructType([StructField(n, StringType()) for n in names] + [StructField("_corrupt_record", StringType())])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("enforceSchema", True)
        .csv(root)
    )
    # Stored, as Spark finds corrupt records only while it reads all columns.
    rows = stored_side(with_object_key(rows, root).where(~F.col("object_key").endswith("_enriched")), "tolerant-scan")
    # Short rows are flagged as well; only rows with more fields than columns
    # make a file unreadable.  Fields are counted at commas outside quotes.
    fields = F.size(F.split(F.col("_corrupt_record"), r',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1))
    too_wide = rows.where(F.col("_corrupt_record").isNotNull() & (fields > len(names))).select("object_key")
    raw = with_object_key(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root), root
    ).select("object_key", F.is_valid_utf8(F.col("content").cast("string")).alias("utf8"), F.col("length"))
    bad_bytes = raw.where(~F.col("utf8") | (F.col("length") == 0)).select("object_key")
    bad = too_wide.unionByName(bad_bytes).distinct()
    return rows.join(bad, "object_key", "left_anti").select(*names, "object_key")
