"""The landing bucket as a table: one row per object key in its listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import keys as K
from airledger.operators.enrich import ENRICHED_SUFFIX
from airledger.schemas import ENRICHED_DATASETS

# Datasets and the city whose location folders a copy selects, by default.
CITY_COPIES = (("weather", "Kyiv"), ("pollution", "Kyiv"), ("sensor", "Zrenjanin"))


def locations(listing: DataFrame) -> DataFrame:
    """Distinct (dataset, location) of keys with at least three segments; folder markers count."""
    k = F.col("object_key")
    return (
        listing.where(K.segment_count(k) >= 3)
        .select(K.dataset_of(k).alias("dataset"), K.location_of(k).alias("location"))
        .distinct()
    )


def under_prefix(listing: DataFrame, prefix: str) -> DataFrame:
    """Objects whose key starts with ``prefix`` (case-sensitive)."""
    return listing.where(F.col("object_key").startswith(prefix)).select("object_key", "size_bytes", "last_modified")


def city_objects(listing: DataFrame, pairs=CITY_COPIES) -> DataFrame:
    """Objects inside location folders that contain a dataset's city (case-sensitive substring).

    A folder is the second segment of a key with at least three segments; a
    key is selected when its own folder is chosen, markers and empty files
    included.  One pass over the listing, no join.
    """
    k = F.col("object_key")
    dataset = K.dataset_of(k)
    city = F.lit(None).cast("string")
    for name, c in reversed(pairs):
        city = F.when(k.startswith(f"{name}/"), F.lit(c)).otherwise(city)
    return (
        listing.withColumn("city", city)
        .where(F.col("city").isNotNull() & (K.segment_count(k) >= 3))
        .where(K.location_of(k).contains(F.col("city")))
        .select(dataset.alias("dataset"), "object_key", "size_bytes")
    )


def enrichment_outcomes(listing: DataFrame, lined_keys: DataFrame, kyiv_dates: DataFrame) -> DataFrame:
    """The first enrichment outcome that applies to each listed object, with its folder date.

    ``lined_keys`` holds (dataset, object_key) of files with at least one
    readings line; ``kyiv_dates`` holds (folder_date) with an estimate.
    """
    k = F.col("object_key")
    in_scope = F.lit(False)
    for d in ENRICHED_DATASETS:
        in_scope = in_scope | k.startswith(f"{d}/")
    parsed = K.key_folder_date(k)
    objs = listing.select(
        "object_key",
        K.dataset_of(k).alias("dataset"),
        (~in_scope | k.endswith("/")).alias("out_of_scope"),
        k.endswith(ENRICHED_SUFFIX).alias("enriched_already"),
        (K.segment_count(k) < 3).alias("short_key"),
        parsed.alias("parsed_date"),
    )
    lined = lined_keys.select("dataset", "object_key", F.lit(True).alias("has_lines"))
    dates = kyiv_dates.select("folder_date", F.lit(True).alias("has_estimate"))
    j = objs.join(lined, ["dataset", "object_key"], "left").join(
        dates, F.col("parsed_date") == F.col("folder_date"), "left"
    )
    outcome = (
        F.when(F.col("out_of_scope"), "out_of_scope")
        .when(F.col("enriched_already"), "already_enriched")
        .when(F.col("short_key"), "invalid_key")
        .when(F.col("parsed_date").isNull(), "invalid_date")
        .when(F.col("has_lines").isNull(), "unreadable")
        .when(F.col("has_estimate").isNull(), "no_estimate")
        .otherwise("enriched")
    )
    early = F.col("outcome").isin("out_of_scope", "already_enriched", "invalid_key", "invalid_date")
    return j.withColumn("outcome", outcome).select(
        "object_key", "outcome", F.when(~early, F.col("parsed_date")).alias("folder_date")
    )


def missing_estimate_reasons(no_estimate: DataFrame, responses: DataFrame) -> DataFrame:
    """Why a file found no estimate: no stored answer, an error status, or no usable Kyiv entry."""
    r = responses.select(F.col("request_date").alias("folder_date"), "status")
    reason = (
        F.when(F.col("status").isNull(), "no_response").when(F.col("status") != 200, "error_status").otherwise("no_match")
    )
    return no_estimate.join(r, "folder_date", "left").select(
        "object_key", K.dataset_of("object_key").alias("dataset"), "folder_date", reason.alias("reason")
    )
