"""Reference SQL (DuckDB dialect) for ingestion and the panel.

Each constant is one self-contained query over views named after the landed
tables.  The test suite runs them in DuckDB and compares the Spark jobs with
them; they state the same rules in plain SQL, independently of the DataFrame
code.
"""

from pressurewatch.sources.panel import INDICATOR_DESCRIPTIONS


def sql_is_nan(x: str) -> str:
    """NaN test that does not rely on column statistics (which leave NaN out)."""
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan')"


def sql_is_finite(x: str) -> str:
    """A number that is neither null, NaN nor infinite (tested on the text form, as above)."""
    text = f"lower(CAST({x} AS VARCHAR))"
    return f"({x} IS NOT NULL AND {text} NOT LIKE '%nan' AND {text} NOT LIKE '%inf')"


# Monthly rows with parsed periods and the rejection reason.
CHECKED_CTES = """
parsed AS (
    SELECT o.*,
        CASE WHEN regexp_full_match(substr(year_month, 1, 4), '[0-9]+')
             THEN TRY_CAST(substr(year_month, 1, 4) AS INTEGER) END AS year,
        CASE WHEN regexp_full_match(substr(year_month, 6, 2), '[0-9]+')
              AND TRY_CAST(substr(year_month, 6, 2) AS INTEGER) BETWEEN 1 AND 12
             THEN TRY_CAST(substr(year_month, 6, 2) AS INTEGER) END AS month
    FROM observations o
    WHERE freq = 'M'
),
checked AS (
    SELECT *,
        CASE WHEN iso2c IS NULL OR iso2c = '' THEN 'missing_code'
             WHEN year IS NULL OR month IS NULL THEN 'bad_period' END AS reason
    FROM parsed
)"""

def clean_cte(pre: str = "", newest: bool = True) -> str:
    """The clean rows: per key the highest revision (the lowest with newest=False)."""
    direction = "DESC" if newest else "ASC"
    return f"""
{pre}clean AS (
    SELECT iso2c, year, month, indicator,
           CASE WHEN {sql_is_nan('value')} THEN NULL ELSE value END AS value, revision, loaded_at
    FROM checked
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY iso2c, year, month, indicator ORDER BY revision {direction}) = 1
)"""


def panel_cte(pre: str = "") -> str:
    return f"""
{pre}panel AS (
    SELECT c.iso2c AS code, c.year, c.month,
           max(CASE WHEN k.symbol = 'e' THEN c.value END) AS e,
           max(CASE WHEN k.symbol = 'fx' THEN c.value END) AS fx
    FROM {pre}clean c JOIN codes k ON c.indicator = k.codes AND k.symbol IS NOT NULL
    GROUP BY c.iso2c, c.year, c.month
)"""


CLEAN_CTES = CHECKED_CTES + "," + clean_cte()

CODES_CTE = f"""
codes AS (
    SELECT codes,
           CASE description WHEN '{INDICATOR_DESCRIPTIONS["e"]}' THEN 'e'
                            WHEN '{INDICATOR_DESCRIPTIONS["fx"]}' THEN 'fx' END AS symbol
    FROM indicator_catalog
)"""

PANEL_CTES = CLEAN_CTES + "," + CODES_CTE + "," + panel_cte()

CLEAN_OBSERVATIONS_SQL = "WITH " + CLEAN_CTES + """
SELECT iso2c, year, month, indicator, value, revision, loaded_at FROM clean"""

OBSERVATION_QUARANTINE_SQL = "WITH " + CHECKED_CTES + """
SELECT iso2c, year_month, indicator, freq, value, revision, loaded_at, reason
FROM checked WHERE reason IS NOT NULL"""

PARSE_PERIOD_SQL = """
WITH texts AS (SELECT DISTINCT year_month FROM observations WHERE year_month IS NOT NULL),
parsed AS (
    SELECT year_month,
        CASE WHEN regexp_full_match(substr(year_month, 1, 4), '[0-9]+')
             THEN TRY_CAST(substr(year_month, 1, 4) AS INTEGER) END AS year,
        CASE WHEN regexp_full_match(substr(year_month, 6, 2), '[0-9]+')
              AND TRY_CAST(substr(year_month, 6, 2) AS INTEGER) BETWEEN 1 AND 12
             THEN TRY_CAST(substr(year_month, 6, 2) AS INTEGER) END AS month
    FROM texts
)
SELECT year_month, year, month, (year IS NOT NULL AND month IS NOT NULL) AS valid FROM parsed"""

INDICATOR_LOOKUP_SQL = f"""
SELECT codes, description,
       CASE description WHEN '{INDICATOR_DESCRIPTIONS["e"]}' THEN 'e' ELSE 'fx' END AS symbol
FROM indicator_catalog
WHERE description IN ('{INDICATOR_DESCRIPTIONS["e"]}', '{INDICATOR_DESCRIPTIONS["fx"]}')"""

BUILD_PANEL_SQL = "WITH " + PANEL_CTES + """
SELECT code, year, month, e, fx FROM panel"""

AREA_DIMENSION_CHECK_SQL = """
WITH key_problems AS (
    SELECT count(*) FILTER (WHERE iso2c IS NULL) + count(iso2c) - count(DISTINCT iso2c)
         + count(*) FILTER (WHERE iso3c IS NULL) + count(iso3c) - count(DISTINCT iso3c) AS n
    FROM areas
)
SELECT o.iso2c, count(*) AS rows
FROM observations o
WHERE o.iso2c IS NOT NULL AND o.iso2c NOT IN (SELECT iso2c FROM areas WHERE iso2c IS NOT NULL)
  AND (SELECT n FROM key_problems) = 0
GROUP BY o.iso2c"""

DATA_QUALITY_REPORT_SQL = "WITH " + CHECKED_CTES + f""",
good AS (
    SELECT *, max(revision) OVER (PARTITION BY iso2c, year, month, indicator) AS top_revision
    FROM checked WHERE reason IS NULL
),
monthly_flags AS (
    SELECT indicator, freq, count(*) FILTER (WHERE reason = 'bad_period') AS bad_period
    FROM checked GROUP BY indicator, freq
),
superseded AS (
    SELECT indicator, freq, count(*) FILTER (WHERE revision < top_revision) AS superseded
    FROM good GROUP BY indicator, freq
),
totals AS (
    SELECT indicator, freq, count(*) AS rows,
           count(*) FILTER (WHERE iso2c IS NULL OR iso2c = '') AS missing_code,
           count(*) FILTER (WHERE value IS NULL) AS null_values,
           count(*) FILTER (WHERE {sql_is_nan('value')}) AS nan_values,
           count(*) FILTER (WHERE value = 0) AS zero_values
    FROM observations GROUP BY indicator, freq
),
distinct_rows AS (
    SELECT indicator, freq, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM observations) d GROUP BY indicator, freq
)
SELECT t.indicator, t.freq, t.rows, t.rows - d.n_distinct AS copies, t.missing_code,
       coalesce(m.bad_period, 0) AS bad_period, t.null_values, t.nan_values, t.zero_values,
       coalesce(s.superseded, 0) AS superseded
FROM totals t
JOIN distinct_rows d ON d.indicator IS NOT DISTINCT FROM t.indicator AND d.freq IS NOT DISTINCT FROM t.freq
LEFT JOIN monthly_flags m ON m.indicator IS NOT DISTINCT FROM t.indicator AND m.freq IS NOT DISTINCT FROM t.freq
LEFT JOIN superseded s ON s.indicator IS NOT DISTINCT FROM t.indicator AND s.freq IS NOT DISTINCT FROM t.freq"""

REVISION_HISTORY_SQL = "WITH " + CHECKED_CTES + f""",
good AS (
    SELECT iso2c, year, month, indicator, revision,
           CASE WHEN {sql_is_nan('value')} THEN NULL ELSE value END AS value
    FROM checked WHERE reason IS NULL
),
grouped AS (
    SELECT iso2c, year, month, indicator,
           count(DISTINCT revision) AS revisions,
           min(revision) AS lo, max(revision) AS hi
    FROM good GROUP BY iso2c, year, month, indicator
    HAVING count(DISTINCT revision) >= 2
),
firsts AS (
    SELECT DISTINCT g.iso2c, g.year, g.month, g.indicator, g.revisions,
           f.value AS first_value, l.value AS last_value
    FROM grouped g
    JOIN good f ON f.iso2c = g.iso2c AND f.year = g.year AND f.month = g.month
                AND f.indicator = g.indicator AND f.revision = g.lo
    JOIN good l ON l.iso2c = g.iso2c AND l.year = g.year AND l.month = g.month
                AND l.indicator = g.indicator AND l.revision = g.hi
)
SELECT iso2c, year, month, indicator, revisions, first_value, last_value,
       NOT ((first_value IS NULL AND last_value IS NULL) OR coalesce(first_value = last_value, FALSE))
       AS changed
FROM firsts"""
