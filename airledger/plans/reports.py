"""The daily pollution-and-visitors report and the readings taken from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import daily
from airledger.plans import duckdb_expressions as D
from airledger.plans.common import REPORT_CITY, REPORT_COUNTRY, kyiv_report_lines

# DuckDB over the same tables: the flagship report.
DAILY_POLLUTION_VISITORS_SQL = """
WITH entries AS (
  SELECT r.request_date AS estimate_date, g.pos,
         json_extract_string(r.body, '$.info[' || g.pos || '].name') AS name,
         TRY_CAST(json_extract(r.body, '$.info[' || g.pos || '].estimated_no_people') AS BIGINT) AS est
  FROM estimate_responses r,
       LATERAL (SELECT unnest(range(0, coalesce(json_array_length(json_extract(r.body, '$.info')), 0)::BIGINT)) AS pos) g
  WHERE r.status = 200 AND json_valid(r.body)
    AND json_type(json_extract(r.body, '$.info')) = 'ARRAY'
),
kyiv AS (
  SELECT estimate_date, (array_agg(est ORDER BY pos))[1] AS est
  FROM entries WHERE name IS NOT NULL AND lower(name) = 'kyiv'
  GROUP BY estimate_date
),
lines AS (
  SELECT p.*, 
         CASE WHEN regexp_matches(split_part(p.object_key, '/', -2), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
              THEN try_strptime(split_part(p.object_key, '/', -2), '%d-%m-%Y')::DATE END AS folder_date,
         CASE WHEN regexp_matches(p.time_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(p.time_date, '%Y-%m-%d %H:%M:%S')::DATE END AS day
  FROM pollution_readings p
  WHERE len(string_split(p.object_key, '/')) >= 3
    AND NOT p.object_key LIKE '%\\_enriched' ESCAPE '\\'
    AND contains(split_part(p.object_key, '/', 2), 'Kyiv')
)
SELECT l.day AS date, 'Kyiv' AS city, 'Ukraine' AS country,
       avg(l.measurement_pm100Atmo * k.est) AS pollution_total_visitor
FROM lines l JOIN kyiv k ON k.estimate_date = l.folder_date AND k.est IS NOT NULL
WHERE l.day IS NOT NULL
GROUP BY l.day
ORDER BY date
"""


_KYIV_LINES = (
    "WITH "
    + D.KYIV_ESTIMATES
    + ","
    + D.enriched_lines("pollution_readings")
    + f""",
lines AS (
  SELECT *, {D.reading_day('time_date')} AS date FROM enriched
  WHERE contains({D.location('object_key')}, 'Kyiv') AND {D.reading_day('time_date')} IS NOT NULL
)"""
)

# DuckDB over the same tables: Kyiv's daily mean PM100 beside the day's largest estimate.
DAILY_PM_VS_TOURISTS_SQL = _KYIV_LINES + """
SELECT date, avg(measurement_pm100Atmo) AS avg_pm100, max(tourist_estimation) AS tourist_estimation
FROM lines GROUP BY date
"""

# DuckDB over the same tables: correlation of daily PM100 with the estimate.
PM_TOURIST_CORRELATION_SQL = _KYIV_LINES + """,
daily AS (SELECT date, avg(measurement_pm100Atmo) AS y, CAST(max(tourist_estimation) AS DOUBLE) AS x
          FROM lines GROUP BY date),
pairs AS (SELECT * FROM daily WHERE x IS NOT NULL AND y IS NOT NULL),
s AS (SELECT count(*) AS n, covar_samp(x, y) AS cxy, var_samp(x) AS vx, var_samp(y) AS vy FROM pairs)
SELECT 'Kyiv' AS city, n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS r,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN (cxy / sqrt(vx * vy)) * (cxy / sqrt(vx * vy)) END AS r2
FROM s
"""

# DuckDB over the same tables: the daily report before and from 2022-04-01.
BEFORE_AFTER_SHIFT_SQL = _KYIV_LINES + """,
series AS (SELECT date, avg(measurement_pm100Atmo * tourist_estimation) AS v FROM lines GROUP BY date),
obs AS (SELECT date, v, CAST(date - DATE '2022-04-01' AS DOUBLE) AS d FROM series WHERE v IS NOT NULL),
s AS (
  SELECT avg(v) FILTER (WHERE date < DATE '2022-04-01') AS mean_before,
         max(v) FILTER (WHERE date < DATE '2022-04-01') AS peak_before,
         avg(v) FILTER (WHERE date >= DATE '2022-04-01') AS mean_after,
         max(v) FILTER (WHERE date >= DATE '2022-04-01') AS peak_after,
         count(v) FILTER (WHERE date >= DATE '2022-04-01') AS n_after,
         covar_samp(d, v) FILTER (WHERE date >= DATE '2022-04-01') AS c,
         var_samp(d) FILTER (WHERE date >= DATE '2022-04-01') AS vd
  FROM obs
)
SELECT 'Kyiv' AS city, mean_before, peak_before, mean_after, peak_after,
       CASE WHEN n_after >= 2 AND vd > 0 THEN c / vd END AS trend_after,
       CASE WHEN mean_before <> 0 THEN mean_after / mean_before END AS ratio_after_to_before
FROM s
"""

# DuckDB over the same tables: unmatched spikes of the two daily series.
UNMATCHED_SPIKES_SQL = _KYIV_LINES + """,
daily AS (SELECT date, avg(measurement_pm100Atmo) AS pm, CAST(max(tourist_estimation) AS DOUBLE) AS est
          FROM lines GROUP BY date),
prev AS (
  SELECT date, pm, est,
         last_value(pm IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm_prev,
         last_value(est IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS est_prev
  FROM daily
)
SELECT date, 'pm100' AS series, pm AS value, pm_prev AS previous, est - est_prev AS other_change FROM prev
WHERE pm IS NOT NULL AND pm_prev IS NOT NULL AND pm_prev > 0 AND pm >= 1.5 * pm_prev
  AND (est IS NULL OR est_prev IS NULL OR est <= est_prev)
UNION ALL
SELECT date, 'estimate', est, est_prev, pm - pm_prev FROM prev
WHERE est IS NOT NULL AND est_prev IS NOT NULL AND est_prev > 0 AND est >= 1.5 * est_prev
  AND (pm IS NULL OR pm_prev IS NULL OR pm <= pm_prev)
"""

# DuckDB over the same tables: runs of three or more unchanged daily values.
FLATLINE_RUNS_SQL = _KYIV_LINES + """,
daily AS (SELECT date, avg(measurement_pm100Atmo) AS pm, CAST(max(tourist_estimation) AS DOUBLE) AS est
          FROM lines GROUP BY date),
long AS (SELECT 'pm100' AS series, date, pm AS value FROM daily WHERE pm IS NOT NULL
         UNION ALL SELECT 'estimate', date, est FROM daily WHERE est IS NOT NULL),
marks AS (SELECT *, CASE WHEN lag(value) OVER (PARTITION BY series ORDER BY date) = value THEN 0 ELSE 1 END AS chg
          FROM long),
runs AS (SELECT *, sum(chg) OVER (PARTITION BY series ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM marks)
SELECT series, min(date) AS start_date, max(date) AS end_date, first(value) AS value, count(*) AS n_days
FROM runs GROUP BY series, run HAVING count(*) >= 3
"""


def daily_pollution_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Per day, mean PM100 × visitor estimate over the report city's enriched pollution lines."""
    return daily.pollution_visitors(kyiv_report_lines(spark, root), REPORT_CITY, REPORT_COUNTRY)


def daily_pm_vs_tourists(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the report city's mean PM100 beside the day's visitor estimate."""
    return daily.pm_vs_tourists(kyiv_report_lines(spark, root))


def pm_tourist_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How strongly and how linearly daily PM100 follows the visitor estimate."""
    return daily.correlation(daily_pm_vs_tourists(spark, root), REPORT_CITY)


def before_after_shift(spark: SparkSession, root: str, cutoff: str = "2022-04-01") -> DataFrame:
    """Mean and peak of the daily report before and from ``cutoff``, and the trend afterwards."""
    return daily.before_after(daily_pollution_visitors(spark, root), cutoff, REPORT_CITY)


def unmatched_spikes(spark: SparkSession, root: str, ratio: float = 1.5) -> DataFrame:
    """Days when PM100 or the estimate jumps by ``ratio`` while the other series does not rise."""
    return daily.unmatched_spikes(daily_pm_vs_tourists(spark, root), ratio)


def flatline_runs(spark: SparkSession, root: str, min_len: int = 3) -> DataFrame:
    """Runs of at least ``min_len`` unchanged daily values of PM100 or the estimate."""
    return daily.flat_runs(daily_pm_vs_tourists(spark, root), min_len)
