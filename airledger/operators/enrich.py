"""Enrichment of readings with the visitor estimate of their file's folder date.

A file is one object key.  Its folder date is the parent folder read as
``d-M-yyyy``; the line's own reading time plays no part in the match.  Keys
that are enrichment outputs, or that have fewer than three segments, are not
enriched.  Lines of files without an estimate are dropped, 0 is a valid
estimate, and every line of a file gets the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import keys as K
from airledger.operators.estimates import city_estimates
from airledger.operators.joins import stored_side

ENRICHED_SUFFIX = "_enriched"


def enrichable(readings: DataFrame, key: str = "object_key") -> DataFrame:
    """Lines of files that enrichment may process, with their ``folder_date``."""
    lines = readings.where(~F.col(key).endswith(ENRICHED_SUFFIX))
    return K.with_key_fields(lines, key, folder_date="folder_date").where(F.col("folder_date").isNotNull())


def enrich_with_city(readings: DataFrame, estimates: DataFrame, city: str) -> DataFrame:
    """Every line of every file gets ``city``'s estimate for the file's folder date.

    ``estimates`` is the (estimate_date, city_key, estimated_no_people) table.
    Returns the reading columns, then ``tourist_estimation``; lines of files
    without an estimate give no rows.
    """
    columns = readings.columns
    lookup = stored_side(city_estimates(estimates, city), "city-estimates")
    return (
        enrichable(readings)
        .join(lookup, "folder_date", "inner")
        .select(*columns, "tourist_estimation")
    )


def folder_city_lines(readings: DataFrame, estimates: DataFrame) -> DataFrame:
    """Lines joined to their own folder city's estimate, keeping ``folder_date``, ``city`` and ``country``."""
    lookup = stored_side(
        estimates.select(
            F.col("estimate_date").alias("folder_date"),
            "city_key",
            F.col("estimated_no_people").alias("tourist_estimation"),
        ),
        "estimates",
    )
    lines = K.with_key_fields(
        readings.where(~F.col("object_key").endswith(ENRICHED_SUFFIX)),
        folder_date="folder_date",
        city="city",
        country="country",
    ).where(F.col("folder_date").isNotNull() & F.col("city").isNotNull())
    return lines.withColumn("city_key", F.lower("city")).join(lookup, ["folder_date", "city_key"], "inner")


def enrich_by_folder_city(readings: DataFrame, estimates: DataFrame) -> DataFrame:
    """Every line gets the estimate of its own folder city on its file's folder date.

    Adds ``city`` (the folder city as written) and ``tourist_estimation``.
    """
    return folder_city_lines(readings, estimates).select(*readings.columns, "city", "tourist_estimation")
