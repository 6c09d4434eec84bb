"""Reference SQL (DuckDB dialect) for validity spans and delivery reports."""

from __future__ import annotations

from pressurewatch.sources.reference_sql import CHECKED_CTES, sql_is_nan

_VALUES = f"""
SELECT DISTINCT iso2c, year_month, year, month, indicator, revision, loaded_at,
       CASE WHEN {sql_is_nan('value')} THEN NULL ELSE value END AS value
FROM checked WHERE reason IS NULL"""

OBSERVATION_VALIDITY_SQL = "WITH " + CHECKED_CTES + f""",
landed AS ({_VALUES}),
spans AS (
    SELECT *, min(loaded_at) OVER (PARTITION BY iso2c, year, month, indicator ORDER BY revision
                                   RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
    FROM landed
)
SELECT iso2c, year_month, year, month, indicator, revision, value, loaded_at AS valid_from, valid_to
FROM spans WHERE valid_to IS NULL OR valid_to > loaded_at"""

DELIVERY_REPORT_SQL = "WITH " + CHECKED_CTES + f""",
landed AS ({_VALUES}),
delivered AS (
    SELECT iso2c, year, month, indicator, revision, value FROM landed
    QUALIFY row_number() OVER (PARTITION BY iso2c, year, month, indicator, revision ORDER BY year_month) = 1
),
compared AS (
    SELECT n.revision, n.iso2c, o.revision IS NULL AS added, n.value IS NOT DISTINCT FROM o.value AS same
    FROM delivered n ASOF LEFT JOIN delivered o
      ON n.iso2c = o.iso2c AND n.year = o.year AND n.month = o.month AND n.indicator = o.indicator AND n.revision > o.revision
)
SELECT c.revision, min(c.loaded_at) AS first_loaded,
       (SELECT count(DISTINCT iso2c) FROM compared d WHERE d.revision = c.revision) AS areas,
       (SELECT count(*) FROM compared d WHERE d.revision = c.revision AND added) AS added,
       (SELECT count(*) FROM compared d WHERE d.revision = c.revision AND NOT added AND NOT same) AS changed,
       (SELECT count(*) FROM compared d WHERE d.revision = c.revision AND NOT added AND same) AS repeated,
       count(*) FILTER (WHERE c.reason IS NOT NULL) AS rejected
FROM checked c GROUP BY c.revision"""
