"""Warehouse tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root``: ``<root>/<name>.parquet``, or ``<root>/<name>``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if "://" in root and not root.startswith("file:"):
        return candidate
    local = candidate[len("file:"):] if candidate.startswith("file:") else candidate
    return candidate if os.path.exists(local) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder, or a single Parquet file, read as a file stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        # A file stream takes a folder or a glob; a single file is given as a
        # glob that matches only itself.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def catalog_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose a Parquet dataset under a catalog name and read it back by that name."""
    spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.table(name)
