"""Jobs over the landing listing: locations, prefixes, enrichment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators import landing
from airledger.operators.estimates import city_estimates
from airledger.plans.common import REPORT_CITY, estimates, tables
from airledger.plans import duckdb_expressions as D


# DuckDB over the same tables: location folders per top-level folder.
LIST_LOCATIONS_SQL = f"""
SELECT DISTINCT split_part(object_key, '/', 1) AS dataset, {D.location('object_key')} AS location
FROM landing_objects WHERE {D.segments('object_key')} >= 3
"""

# DuckDB over the same tables: objects under 'pollution/'.
LIST_OBJECTS_UNDER_PREFIX_SQL = """
SELECT object_key, size_bytes, last_modified FROM landing_objects WHERE starts_with(object_key, 'pollution/')
"""

_OUTCOMES = "WITH " + D.KYIV_ESTIMATES + f""",
lined AS (SELECT DISTINCT 'pollution' AS dataset, object_key FROM pollution_readings
          UNION SELECT DISTINCT 'weather', object_key FROM weather_readings),
o AS (
  SELECT l.object_key, {D.folder_date('l.object_key')} AS fd,
    CASE
      WHEN NOT (starts_with(l.object_key, 'weather/') OR starts_with(l.object_key, 'pollution/'))
           OR suffix(l.object_key, '/') THEN 'out_of_scope'
      WHEN suffix(l.object_key, '_enriched') THEN 'already_enriched'
      WHEN {D.segments('l.object_key')} < 3 THEN 'invalid_key'
      WHEN {D.folder_date('l.object_key')} IS NULL THEN 'invalid_date'
      WHEN NOT EXISTS (SELECT 1 FROM lined x WHERE x.object_key = l.object_key
                       AND x.dataset = split_part(l.object_key, '/', 1)) THEN 'unreadable'
      WHEN NOT EXISTS (SELECT 1 FROM kyiv k WHERE k.folder_date = {D.folder_date('l.object_key')}) THEN 'no_estimate'
      ELSE 'enriched' END AS outcome
  FROM landing_objects l
)"""

# DuckDB over the same tables: each listed object's enrichment outcome.
ENRICHMENT_FILE_OUTCOMES_SQL = _OUTCOMES + """
SELECT object_key, outcome,
       CASE WHEN outcome IN ('out_of_scope', 'already_enriched', 'invalid_key', 'invalid_date') THEN NULL ELSE fd END
         AS folder_date
FROM o
"""

# DuckDB over the same tables: files skipped for lack of an estimate, with the cause.
MISSING_ESTIMATE_FILES_SQL = _OUTCOMES + """
SELECT o.object_key, split_part(o.object_key, '/', 1) AS dataset, o.fd AS folder_date,
       CASE WHEN r.status IS NULL THEN 'no_response' WHEN r.status <> 200 THEN 'error_status' ELSE 'no_match' END
         AS reason
FROM o LEFT JOIN estimate_responses r ON r.request_date = o.fd
WHERE o.outcome = 'no_estimate'
"""

def list_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location folders directly under each top-level folder."""
    (listing,) = tables(spark, root, "landing_objects")
    return landing.locations(listing)


def list_objects_under_prefix(spark: SparkSession, root: str, prefix: str = "pollution/") -> DataFrame:
    """Every listed object under ``prefix`` with its size and modification time."""
    (listing,) = tables(spark, root, "landing_objects")
    return landing.under_prefix(listing, prefix)


def enrichment_file_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every listed object with its enrichment outcome and folder date."""
    listing, p, w = tables(spark, root, "landing_objects", "pollution_readings", "weather_readings")
    lined = (
        p.select("object_key").distinct().withColumn("dataset", F.lit("pollution"))
        .unionByName(w.select("object_key").distinct().withColumn("dataset", F.lit("weather")))
    )
    dates = city_estimates(estimates(spark, root), REPORT_CITY).select("folder_date")
    return landing.enrichment_outcomes(listing, lined, dates)


def missing_estimate_files(spark: SparkSession, root: str) -> DataFrame:
    """Valid, readable files that enrichment skipped for lack of an estimate, with the cause."""
    (responses,) = tables(spark, root, "estimate_responses")
    skipped = enrichment_file_outcomes(spark, root).where(F.col("outcome") == "no_estimate")
    return landing.missing_estimate_reasons(skipped, responses)
