"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import keys as K
from airledger.operators.enrich import enrich_with_city
from airledger.operators.estimates import estimate_table
from airledger.session import use_utc
from airledger.sources.tables import read_table

REPORT_CITY = "Kyiv"
REPORT_COUNTRY = "Ukraine"


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def estimates(spark: SparkSession, root: str) -> DataFrame:
    """The estimate table rebuilt from stored service answers."""
    (responses,) = tables(spark, root, "estimate_responses")
    return estimate_table(responses)


def kyiv_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Enriched pollution lines of files in location folders naming the report city."""
    (readings,) = tables(spark, root, "pollution_readings")
    in_city = readings.where(F.col("object_key").contains(REPORT_CITY)).where(
        K.location_of("object_key").contains(REPORT_CITY)
    )
    return enrich_with_city(in_city, estimates(spark, root), REPORT_CITY)
