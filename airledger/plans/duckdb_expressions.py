"""DuckDB spellings of the column rules, used to state queries' results in SQL.

Each job module keeps, beside its code, SQL that computes the same result
over the same tables in DuckDB; tests compare the two.  These helpers write
the shared rules (strict reading time, folder date, folder city) once.
"""

from __future__ import annotations


def reading_time(c: str) -> str:
    """Strict ``yyyy-MM-dd HH:mm:ss`` text as a timestamp, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"
    )


def reading_day(c: str) -> str:
    return f"CAST({reading_time(c)} AS DATE)"


def segments(key: str) -> str:
    return f"len(string_split({key}, '/'))"


def location(key: str) -> str:
    return f"split_part({key}, '/', 2)"


def folder_date(key: str) -> str:
    """The key's parent folder as a ``d-M-yyyy`` date, for keys of three or more segments."""
    seg = f"split_part({key}, '/', -2)"
    return (
        f"(CASE WHEN {segments(key)} >= 3 AND regexp_matches({seg}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({seg}, '%d-%m-%Y') AS DATE) END)"
    )


def folder_city(key: str) -> str:
    loc = location(key)
    return f"(CASE WHEN len(string_split({loc}, ',')) >= 3 THEN trim(string_split({loc}, ',')[-2]) END)"


def folder_country(key: str) -> str:
    loc = location(key)
    return f"(CASE WHEN len(string_split({loc}, ',')) >= 3 THEN trim(replace(string_split({loc}, ',')[-1], ')', '')) END)"


def nanos_day(c: str) -> str:
    """UTC date of epoch nanoseconds by exact integer floor division."""
    return f"(DATE '1970-01-01' + CAST(({c} - (({c} % 86400000000000) + 86400000000000) % 86400000000000) // 86400000000000 AS INTEGER))"


# Entries of usable estimate answers: (estimate_date, pos, name, est).
ESTIMATE_ENTRIES = """
estimate_entries AS (
  SELECT r.request_date AS estimate_date, g.pos,
         json_extract_string(r.body, '$.info[' || g.pos || '].name') AS name,
         TRY_CAST(json_extract(r.body, '$.info[' || g.pos || '].estimated_no_people') AS BIGINT) AS est
  FROM estimate_responses r,
       LATERAL (SELECT unnest(range(0, coalesce(json_array_length(json_extract(r.body, '$.info')), 0)::BIGINT)) AS pos) g
  WHERE r.status = 200 AND json_valid(r.body)
    AND json_type(json_extract(r.body, '$.info')) = 'ARRAY'
)"""

# One estimate per (estimate_date, city_key).
ESTIMATE_TABLE = ESTIMATE_ENTRIES + """,
estimate_table AS (
  SELECT estimate_date, city_key, est AS estimated_no_people FROM (
    SELECT estimate_date, lower(name) AS city_key, (array_agg(est ORDER BY pos))[1] AS est
    FROM estimate_entries WHERE name IS NOT NULL
    GROUP BY estimate_date, lower(name)
  ) WHERE est IS NOT NULL
)"""

# Kyiv's estimate per folder date.
KYIV_ESTIMATES = ESTIMATE_TABLE + """,
kyiv AS (SELECT estimate_date AS folder_date, estimated_no_people AS tourist_estimation
         FROM estimate_table WHERE city_key = 'kyiv')"""


def enriched_lines(table: str) -> str:
    """CTE ``enriched``: the table's lines of enrichable files joined to Kyiv's estimate by folder date."""
    return f"""
enriched AS (
  SELECT t.*, k.tourist_estimation
  FROM {table} t JOIN kyiv k ON k.folder_date = {folder_date('t.object_key')}
  WHERE NOT suffix(t.object_key, '_enriched')
)"""
