"""Visitor estimates: from stored service answers to one value per date and city.

The service answers one request per date with a JSON list of
``{name, estimated_no_people}`` entries.  The first entry whose lower-cased
name matches a city decides that city's estimate, even when its value is
null; duplicates therefore never multiply rows in a later join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.json import json_object
from airledger.schemas import ESTIMATE_BODY


def estimate_entries(responses: DataFrame) -> DataFrame:
    """Every named entry of every usable answer, with its position in the list.

    Usable means status 200 and a body that is a JSON object holding an
    ``info`` array.  Entries without a name are dropped.
    Columns: estimate_date, pos, name, city_key, estimated_no_people.
    """
    parsed = responses.where(F.col("status") == 200).select(
        F.col("request_date").alias("estimate_date"),
        json_object("body", ESTIMATE_BODY).alias("b"),
    )
    return (
        parsed.select("estimate_date", F.posexplode("b.info").alias("pos", "e"))
        .where(F.col("e.name").isNotNull())
        .select(
            "estimate_date",
            "pos",
            F.col("e.name").alias("name"),
            F.lower(F.col("e.name")).alias("city_key"),
            F.col("e.estimated_no_people").alias("estimated_no_people"),
        )
    )


def estimate_table(responses: DataFrame) -> DataFrame:
    """One estimate per (estimate_date, city_key): the first entry's value, when it is not null."""
    return (
        estimate_entries(responses)
        .groupBy("estimate_date", "city_key")
        .agg(F.min_by("estimated_no_people", "pos").alias("estimated_no_people"))
        .where(F.col("estimated_no_people").isNotNull())
    )


def city_estimates(estimates: DataFrame, city: str) -> DataFrame:
    """The estimate series of one city, matched case-insensitively: (folder_date, tourist_estimation)."""
    return estimates.where(F.col("city_key") == F.lower(F.lit(city))).select(
        F.col("estimate_date").alias("folder_date"),
        F.col("estimated_no_people").alias("tourist_estimation"),
    )


def name_conflicts(responses: DataFrame) -> DataFrame:
    """Dates on which one city appears more than once, ignoring case, and how the values disagree."""
    return (
        estimate_entries(responses)
        .groupBy("estimate_date", "city_key")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min_by("estimated_no_people", "pos").alias("first_estimate"),
            F.count_distinct("estimated_no_people").alias("distinct_values"),
        )
        .where(F.col("entries") >= 2)
    )


def coverage_by_city(estimates: DataFrame) -> DataFrame:
    """Per city: days with an estimate, first and last date, missing days between, zero days."""
    return (
        estimates.groupBy("city_key")
        .agg(
            F.count_distinct("estimate_date").alias("days"),
            F.min("estimate_date").alias("first_date"),
            F.max("estimate_date").alias("last_date"),
            F.sum(F.when(F.col("estimated_no_people") == 0, 1).otherwise(0)).cast("long").alias("zero_days"),
        )
        .select(
            "city_key",
            "days",
            "first_date",
            "last_date",
            (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("long").alias("missing_days"),
            "zero_days",
        )
    )
