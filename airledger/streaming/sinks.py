"""Idempotent micro-batch sinks on plain Parquet.

Each micro-batch is written to its own folder ``batches/batch=<id>``,
replacing any earlier attempt of the same batch, so a batch replayed after a
failure leaves the sink as it was.  An upsert sink is resolved on read: for
each key the row of the latest batch wins.  A snapshot,
``snapshots/upto=<id>``, holds the resolved rows of all batches up to ``id``;
readers merge the latest complete snapshot with the newer batches only, which
partition pruning keeps to the folders written since.  Nothing ever rewrites
a folder being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sources.storage import numbered_folders


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batches/batch={batch_id}"


def _write(df: DataFrame, path: str, partition_by: str | None) -> None:
    if partition_by:
        df = df.hint("rebalance", partition_by)
    df.write.mode("overwrite").partitionBy(*([partition_by] if partition_by else [])).parquet(path)


def write_batch(df: DataFrame, batch_id: int, root: str, partition_by: str | None = None) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    _write(df, batch_path(root, batch_id), partition_by)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches of a sink with their ``batch`` number; empty when none was written."""
    path = f"{root.rstrip('/')}/batches"
    if not numbered_folders(spark, path, "batch", complete=True):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)


def latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """Number of the last complete snapshot; one without rows counts too."""
    return max(numbered_folders(spark, f"{root.rstrip('/')}/snapshots", "upto", complete=True), default=None)


def _resolve(data: DataFrame, keys: list[str], version: str | list[str] | None = None) -> DataFrame:
    values = [c for c in data.columns if c not in keys and c != "batch"]
    versions = [version] if isinstance(version, str) else list(version or [])
    order = F.struct(*[F.col(v) for v in versions], F.col("batch")) if versions else F.col("batch")
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), order)
    return data.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def read_upserts(
    spark: SparkSession, root: str, schema: str, keys: list[str], version: str | list[str] | None = None
) -> DataFrame:
    """The sink's current rows: per key, the row with the largest ``version``, then of the latest batch.

    Without ``version`` the latest batch wins.  ``max_by`` is a partial
    aggregate, so a key written by many batches is combined map-side before
    the shuffle.
    """
    data = read_batches(spark, root, schema)
    upto = latest_snapshot(spark, root)
    if upto is not None:
        snap = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/snapshots/upto={upto}").withColumn("batch", F.lit(upto).cast("bigint"))
        data = snap.unionByName(data.where(F.col("batch") > upto))
    return _resolve(data, keys, version)


def last_batch(spark: SparkSession, root: str) -> int | None:
    """Number of the last batch or snapshot, with or without rows."""
    root = root.rstrip("/")
    numbers = numbered_folders(spark, f"{root}/batches", "batch") + numbered_folders(spark, f"{root}/snapshots", "upto")
    return max(numbers, default=None)


def write_snapshot(df: DataFrame, root: str, upto: int, partition_by: str | None = None) -> None:
    """Make ``df`` the sink's rows as of batch ``upto``; batches up to it are no longer read."""
    _write(df, f"{root.rstrip('/')}/snapshots/upto={upto}", partition_by)


def snapshot(
    spark: SparkSession,
    root: str,
    schema: str,
    keys: list[str],
    version: str | list[str] | None = None,
    partition_by: str | None = None,
) -> int | None:
    """Write the resolved rows of all batches so far as a snapshot; returns the last batch it covers."""
    batches = read_batches(spark, root, schema)
    upto = max(numbered_folders(spark, f"{root.rstrip('/')}/batches", "batch", complete=True), default=None)
    if upto is None:
        return None
    data = batches.where(F.col("batch") <= upto)
    previous = latest_snapshot(spark, root)
    if previous is not None:
        snap = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/snapshots/upto={previous}")
        data = snap.withColumn("batch", F.lit(previous).cast("bigint")).unionByName(
            data.where(F.col("batch") > previous)
        )
    write_snapshot(_resolve(data, keys, version), root, upto, partition_by)
    return upto
