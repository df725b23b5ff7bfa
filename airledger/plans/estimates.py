"""Jobs over the stored answers of the visitor-estimate service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import estimates as E
from airledger.plans.common import estimates, tables
from airledger.plans import duckdb_expressions as D


# DuckDB over the same tables: the estimate table.
BUILD_ESTIMATE_TABLE_SQL = "WITH " + D.ESTIMATE_TABLE + """
SELECT estimate_date, city_key, estimated_no_people FROM estimate_table
"""

# DuckDB over the same tables: estimate coverage per city.
ESTIMATE_COVERAGE_BY_CITY_SQL = "WITH " + D.ESTIMATE_TABLE + """
SELECT city_key, count(DISTINCT estimate_date) AS days, min(estimate_date) AS first_date,
       max(estimate_date) AS last_date,
       CAST(max(estimate_date) - min(estimate_date) + 1 - count(DISTINCT estimate_date) AS BIGINT) AS missing_days,
       count(*) FILTER (WHERE estimated_no_people = 0) AS zero_days
FROM estimate_table GROUP BY city_key
"""

# DuckDB over the same tables: cities listed more than once on a date.
ESTIMATE_NAME_CONFLICTS_SQL = "WITH " + D.ESTIMATE_ENTRIES + """
SELECT estimate_date, lower(name) AS city_key, count(*) AS entries, (array_agg(est ORDER BY pos))[1] AS first_estimate,
       count(DISTINCT est) AS distinct_values
FROM estimate_entries WHERE name IS NOT NULL
GROUP BY estimate_date, lower(name) HAVING count(*) >= 2
"""

def build_estimate_table(spark: SparkSession, root: str) -> DataFrame:
    """One estimate per date and lower-cased city name, rebuilt from stored answers."""
    return estimates(spark, root)


def estimate_coverage_by_city(spark: SparkSession, root: str) -> DataFrame:
    """How completely the stored estimates cover each city."""
    return E.coverage_by_city(estimates(spark, root))


def estimate_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which one city is listed more than once, ignoring case."""
    (responses,) = tables(spark, root, "estimate_responses")
    return E.name_conflicts(responses)
