"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airledger.session import work_path


def stored_side(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, stored below the checkpoint root and read back.

    The planner then knows the table's bytes: it ships the table whole to the
    executors only below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles
    both sides above it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
