"""Tables that other sessions find by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.sources.storage import path_exists


def publish_table(df: DataFrame, name: str, path: str, partition_by: str, described: list[str]) -> None:
    """Replace the catalog table ``name``, whose files lie at ``path``, with ``df``.

    The table is partitioned by one column and has statistics of the columns ``described``, so the planner
    knows its size and skips what a query does not ask for.  Publishing the same rows again changes nothing.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).option("path", path).saveAsTable(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(described)}")


def open_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The table ``name``; a session whose catalog does not keep tables learns it again from the files at ``path``."""
    if not spark.catalog.tableExists(name) and path_exists(spark, path):
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
        spark.catalog.createTable(name, path=path, source="parquet")
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
