"""Positions of rows in an order, found by many tasks at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import stored_side


def _placed(df: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """``df`` dealt out by range: ``_at`` rises with the order, ``_range`` is the same in each task."""
    lines = df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    # The number has the partition above bit 33 and the row's place in it below.
    placed = stored_side(lines.withColumn("_at", F.monotonically_increasing_id()), "ranked")
    return placed.withColumn("_range", F.shiftright("_at", 33))


def _with_earlier(placed: DataFrame, groups: list[str], amount: Column, *more: Column) -> DataFrame:
    """Adds ``_before``, the sum of ``amount`` over the rows of the same group in earlier ranges, and ``more`` per range."""
    named = [F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]
    counts = placed.groupBy(*named, F.col("_range").alias("_r")).agg(F.sum(amount).alias("_n"), *more)
    before = Window.partitionBy(*[f"_g{i}" for i in range(len(groups))]).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    same = F.col("_range") == F.col("_r")
    for i, g in enumerate(groups):
        same = same & placed[g].eqNullSafe(counts[f"_g{i}"])
    return placed.join(counts, same)


def with_position(df: DataFrame, groups: list[str], order: list[str], name: str = "position") -> DataFrame:
    """Adds ``name``: each row's place, from 1, among the rows equal in ``groups``, in ascending ``order``.

    Rows are dealt out by range and numbered where they lie; the rows that earlier ranges hold of
    the same group are added.  So a group with most of all rows is ranked by many tasks, and only
    one count per group and range is gathered.  Nulls come first and count as equal in ``groups``;
    rows equal in all these columns get consecutive places in no fixed order.
    """
    rows = _with_earlier(_placed(df, groups, order), groups, F.lit(1), F.min("_at").alias("_first"))
    return rows.select(*df.columns, (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias(name))


def with_running_count(df: DataFrame, groups: list[str], order: list[str], counted: str, name: str) -> DataFrame:
    """Adds ``name``: how many rows up to each one, itself included, are ``counted`` (a boolean column).

    Groups, order and the way rows are dealt out are as in ``with_position``.
    """
    amount = F.col(counted).cast("int")
    rows = _with_earlier(_placed(df, groups, order), groups, amount)
    here = Window.partitionBy(*groups, "_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(*[F.col(c) for c in df.columns], (F.sum(amount).over(here) + F.col("_before")).alias(name))
