"""Reference SQL (DuckDB dialect) for the reports on what happens around and ahead of crises."""

from __future__ import annotations

from pressurewatch.params import DEFAULT_PARAMS
from pressurewatch.plans.reference_sql import SWEEP_CTES, monitor_ctes
from pressurewatch.sources.reference_sql import sql_is_finite

_ROWS = "WITH " + monitor_ctes(DEFAULT_PARAMS.with_display(None, None)) + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY year, month) AS n FROM monitor)"""

CRISIS_DURATIONS_SQL = _ROWS + """
SELECT c.code, c.country, c.date,
       coalesce((SELECT min(r.n) FROM numbered r WHERE r.code = c.code AND r.n > c.n AND coalesce(r.above_trigger, 0) <> 1),
                (SELECT max(r.n) + 1 FROM numbered r WHERE r.code = c.code)) - c.n - 1 AS rows_above
FROM numbered c WHERE c.cc = 1"""

CRISIS_EVENT_STUDY_SQL = _ROWS + f""",
paths AS (
    SELECT r.n - c.n AS rows_after, r.erpi,
           CASE WHEN b.e <> 0 THEN r.e / b.e END AS e_ratio, CASE WHEN b.fx <> 0 THEN r.fx / b.fx END AS fx_ratio
    FROM numbered c JOIN numbered r ON r.code = c.code AND r.n BETWEEN c.n - 12 AND c.n + 12
    LEFT JOIN numbered b ON b.code = c.code AND b.n = c.n - 1
    WHERE c.cc = 1
)
SELECT CAST(rows_after AS INTEGER) AS rows_after, count(*) AS crises,
       median(e_ratio) FILTER (WHERE {sql_is_finite('e_ratio')}) AS e_ratio,
       median(fx_ratio) FILTER (WHERE {sql_is_finite('fx_ratio')}) AS fx_ratio,
       median(erpi) FILTER (WHERE {sql_is_finite('erpi')}) AS erpi
FROM paths GROUP BY rows_after"""

EARLY_WARNING_SIGNALS_SQL = _ROWS + f""",
spans AS (SELECT a.iso2c, m.code, min(year * 12 + month) AS first_month, max(year * 12 + month) AS last_month
          FROM monitor m JOIN areas a ON a.iso3c = m.code GROUP BY ALL),
yearly AS (
    SELECT n.iso2c, n.indicator, n.year * 12 + n.month AS at, CASE WHEN o.value <> 0 THEN n.value / o.value - 1 END AS change
    FROM clean n JOIN clean o ON o.iso2c = n.iso2c AND o.indicator = n.indicator AND o.year = n.year - 1 AND o.month = n.month
),
limited AS (
    SELECT *, quantile_cont(change, 0.1) OVER (PARTITION BY iso2c, indicator) AS low,
           quantile_cont(change, 0.9) OVER (PARTITION BY iso2c, indicator) AS high
    FROM yearly WHERE {sql_is_finite('change')}
),
judged AS (
    SELECT l.*, EXISTS (SELECT 1 FROM monitor m WHERE m.code = s.code AND m.cc = 1
                        AND m.year * 12 + m.month BETWEEN l.at + 1 AND l.at + 24) AS follows
    FROM limited l JOIN spans s ON s.iso2c = l.iso2c AND l.at BETWEEN s.first_month AND s.last_month - 24
),
signals AS (SELECT indicator, 'low' AS side, change < low AS signal, follows FROM judged
            UNION ALL SELECT indicator, 'high', change > high, follows FROM judged),
counts AS (
    SELECT indicator, side, count(*) FILTER (WHERE signal AND follows) AS hits,
           count(*) FILTER (WHERE signal AND NOT follows) AS false_alarms,
           count(*) FILTER (WHERE NOT signal AND follows) AS misses,
           count(*) FILTER (WHERE NOT signal AND NOT follows) AS quiet
    FROM signals GROUP BY ALL
)
SELECT *, CASE WHEN hits > 0 AND false_alarms + quiet > 0
               THEN (false_alarms / (false_alarms + quiet)) / (hits / (hits + misses)) END AS noise_to_signal
FROM counts"""

SCENARIO_SENSITIVITY_SQL = "WITH " + SWEEP_CTES + """,
years AS (SELECT code, country, year, scenario, max(cc) AS flagged FROM sweep GROUP BY ALL)
SELECT code, country, year, count(*) AS scenarios, CAST(sum(flagged) AS BIGINT) AS flagged, sum(flagged) / count(*) AS share
FROM years GROUP BY code, country, year"""

CRISIS_WAVES_SQL = _ROWS + """,
crises AS (SELECT region, code, date, year * 12 + month AS month_number FROM monitor WHERE cc = 1 AND region IS NOT NULL),
months AS (SELECT DISTINCT region, month_number FROM crises),
marked AS (SELECT *, CASE WHEN month_number - lag(month_number) OVER (PARTITION BY region ORDER BY month_number) < 6 THEN 0 ELSE 1 END AS starts FROM months),
numbered_waves AS (SELECT *, sum(starts) OVER (PARTITION BY region ORDER BY month_number) AS wave FROM marked),
waves AS (SELECT c.*, w.wave FROM crises c JOIN numbered_waves w ON w.region = c.region AND w.month_number = c.month_number)
SELECT region, min(date) AS first_month, max(date) AS last_month, count(*) AS crises, list_sort(list_distinct(list(code))) AS codes
FROM waves GROUP BY region, wave"""

CRISIS_CONTAGION_SQL = _ROWS + """,
placed AS (SELECT *, year * 12 + month AS at FROM monitor WHERE region IS NOT NULL),
judged AS (
    SELECT r.region, r.cc, EXISTS (SELECT 1 FROM placed o WHERE o.region = r.region AND o.code <> r.code AND o.cc = 1
                                   AND o.at BETWEEN r.at - 6 AND r.at - 1) AS exposed
    FROM placed r
),
counts AS (
    SELECT region, count(*) FILTER (WHERE exposed) AS exposed_rows, count(*) FILTER (WHERE exposed AND cc = 1) AS exposed_crises,
           count(*) FILTER (WHERE NOT exposed) AS other_rows, count(*) FILTER (WHERE NOT exposed AND cc = 1) AS other_crises
    FROM judged GROUP BY region
)
SELECT *, CASE WHEN exposed_rows > 0 AND other_rows > 0 AND other_crises > 0
               THEN (exposed_crises / exposed_rows) / (other_crises / other_rows) END AS risk_ratio
FROM counts"""
