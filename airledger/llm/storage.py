"""Intermediate tables that outlive executors, and reading of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.session import work_path
from airledger.sources.tables import read_table

# A word: a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Cuts lineage, so that a lost executor costs a re-read instead of a
    recomputation, and gives the planner real sizes.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column | str = "text") -> Column:
    """128 bits that identify a text; null and empty texts differ."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.md5(text.cast("binary")), F.lit(""))


def whole_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per distinct (id, text): ``_id``, ``_text_key`` and the whole first row as ``_row``.

    Rows are combined on each task before the shuffle, so a text repeated in a
    third of all rows does not pile up in one task.
    """
    return (
        docs.select(F.col(id_col).alias("_id"), text_key(text_col).alias("_text_key"), F.struct("*").alias("_row"))
        .groupBy("_id", "_text_key")
        .agg(F.first("_row").alias("_row"))
    )
