"""Reference SQL (DuckDB dialect) for the detectors and the views built on them.

Each ``*_SQL`` constant is one self-contained query over views named after the
landed tables (observations, areas, indicator_catalog, scenarios).  The test
suite compares the Spark jobs with them.  Infinite pressure values are handled
explicitly here, because DuckDB's sample sd rejects infinite input.
"""

from __future__ import annotations

from pressurewatch.params import BASELINE_PARAMS, DEFAULT_PARAMS, DetectorParams
from pressurewatch.sources.reference_sql import (
    CLEAN_CTES,
    PANEL_CTES,
    clean_cte,
    panel_cte,
    sql_is_finite,
    sql_is_nan,
)


def _change(x: str, prev: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL OR {prev} IS NULL THEN NULL "
        f"WHEN {prev} = 0 THEN CASE WHEN {x} > 0 THEN 'inf'::DOUBLE WHEN {x} < 0 THEN '-inf'::DOUBLE END "
        f"ELSE {x} / {prev} - 1 END"
    )


def _index_ctes(p: DetectorParams, source: str = "panel", pre: str = "") -> str:
    """CTEs from ``source`` to ``trig``: level statistics, erpi and the trigger."""
    return f""",
{pre}base AS (SELECT * FROM {source} WHERE year > {p.start}),
{pre}lvl AS (
    SELECT *,
        avg(e) OVER w_sd AS e_mean, avg(fx) OVER w_sd AS fx_mean,
        stddev_samp(e) OVER w_sd AS e_sd, stddev_samp(fx) OVER w_sd AS fx_sd,
        lag(e) OVER w AS e_prev, lag(fx) OVER w AS fx_prev
    FROM {pre}base
    WINDOW w AS (PARTITION BY code ORDER BY year, month),
           w_sd AS (PARTITION BY code ORDER BY year, month ROWS BETWEEN {p.sd_w - 1} PRECEDING AND CURRENT ROW)
),
{pre}chg AS (SELECT *, {_change('e', 'e_prev')} AS e_chg, {_change('fx', 'fx_prev')} AS fx_chg FROM {pre}lvl),
{pre}raw_idx AS (
    SELECT *, CASE WHEN fx_sd = 0 THEN NULL ELSE e_chg - (e_sd / fx_sd) * fx_chg END AS raw_erpi
    FROM {pre}chg WHERE e_chg IS NOT NULL AND fx_chg IS NOT NULL
),
{pre}idx AS (SELECT *, CASE WHEN {sql_is_nan('raw_erpi')} THEN NULL ELSE raw_erpi END AS erpi FROM {pre}raw_idx),
{pre}st AS (
    SELECT *,
        count(*) FILTER (WHERE erpi = 'inf'::DOUBLE) OVER w_e AS n_pinf,
        count(*) FILTER (WHERE erpi = '-inf'::DOUBLE) OVER w_e AS n_ninf,
        avg(CASE WHEN NOT isinf(erpi) THEN erpi END) OVER w_e AS fin_mean,
        stddev_samp(CASE WHEN NOT isinf(erpi) THEN erpi END) OVER w_e AS fin_sd
    FROM {pre}idx
    WINDOW w_e AS (PARTITION BY code ORDER BY year, month ROWS BETWEEN {p.erpi_w - 1} PRECEDING AND CURRENT ROW)
),
{pre}stats AS (
    SELECT *,
        CASE WHEN n_pinf > 0 AND n_ninf > 0 THEN NULL WHEN n_pinf > 0 THEN 'inf'::DOUBLE
             WHEN n_ninf > 0 THEN '-inf'::DOUBLE ELSE fin_mean END AS erpi_mean,
        CASE WHEN n_pinf + n_ninf > 0 THEN NULL ELSE fin_sd END AS erpi_sd
    FROM {pre}st
),
{pre}trig AS (
    SELECT *, erpi_mean + {float(p.eta)!r} * erpi_sd AS trigger,
        CASE WHEN erpi > erpi_mean + {float(p.eta)!r} * erpi_sd THEN 1
             WHEN erpi <= erpi_mean + {float(p.eta)!r} * erpi_sd THEN 0 END AS above_trigger
    FROM {pre}stats
)"""


def _detector_ctes(p: DetectorParams, source: str = "panel", pre: str = "") -> str:
    """CTEs up to ``{pre}detected``: the interactive detector keyed by observation code."""
    a = p.acc_stress
    return _index_ctes(p, source, pre) + f""",
{pre}flags AS (
    SELECT *, CASE WHEN erpi > trigger AND erpi > {float(p.delta)!r} THEN 1 ELSE 0 END AS candidate
    FROM {pre}trig
),
{pre}cool AS (
    SELECT *,
        sum(candidate) OVER (PARTITION BY code ORDER BY year, month
                             ROWS BETWEEN {a - 1} PRECEDING AND CURRENT ROW) AS acc_above_cc,
        sum(candidate) OVER (PARTITION BY code ORDER BY year, month
                             ROWS BETWEEN {a} PRECEDING AND 1 PRECEDING) AS quiet_sum
    FROM {pre}flags
),
{pre}crisis AS (SELECT *, CASE WHEN candidate = 1 AND quiet_sum = 0 THEN 1 ELSE 0 END AS cc FROM {pre}cool),
{pre}detected AS (
    SELECT *,
        sum(cc) OVER (PARTITION BY code ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS acc_cc
    FROM {pre}crisis
)"""


def _range_filter(p: DetectorParams, alias: str = "d") -> str:
    conds = ["TRUE"]
    if p.range_from is not None:
        conds.append(f"{alias}.year >= {p.range_from}")
    if p.range_to is not None:
        conds.append(f"{alias}.year <= {p.range_to}")
    return " AND ".join(conds)


MONITOR_SELECT = """
    a.iso3c AS code, a.country, a.region, a.continent, make_date(d.year, d.month, 1) AS date,
    d.year, d.month, d.e, d.fx, d.e_mean, d.fx_mean, d.e_sd, d.fx_sd, d.e_chg, d.fx_chg,
    d.erpi, d.erpi_mean, d.erpi_sd, d.trigger,
    CAST(d.above_trigger AS INTEGER) AS above_trigger, CAST(d.cc AS INTEGER) AS cc,
    CAST(d.acc_above_cc AS BIGINT) AS acc_above_cc, CAST(d.acc_cc AS BIGINT) AS acc_cc,
    CASE WHEN d.cc = 1 THEN d.erpi + 0.01 END AS cc_plot,
    CASE WHEN d.cc = 1 THEN CAST(d.acc_cc AS BIGINT) END AS acc_cc_plot,
    CASE WHEN d.e_sd = 0 THEN NULL ELSE (d.e - d.e_mean) / d.e_sd END AS std_e,
    CASE WHEN d.fx_sd = 0 THEN NULL ELSE (d.fx - d.fx_mean) / d.fx_sd END AS std_fx"""


def monitor_ctes(p: DetectorParams = DEFAULT_PARAMS, name: str = "monitor", panel_ctes: str = PANEL_CTES,
                 source: str = "panel", pre: str = "") -> str:
    """All CTEs up to ``name``: the published monitor table for parameters ``p``."""
    return panel_ctes + _detector_ctes(p, source, pre) + f""",
{name} AS (
    SELECT {MONITOR_SELECT}
    FROM {pre}detected d JOIN areas a ON d.code = a.iso2c
    WHERE d.code <> 'AN' AND {_range_filter(p)}
)"""


def detection_sql(p: DetectorParams = DEFAULT_PARAMS) -> str:
    return "WITH " + monitor_ctes(p) + "\nSELECT * FROM monitor"


def baseline_ctes(p: DetectorParams = BASELINE_PARAMS, name: str = "baseline", with_panel: bool = True) -> str:
    pre = "b_"
    head = PANEL_CTES if with_panel else ""
    return head + _index_ctes(p, "panel", pre) + f""",
b_cool AS (
    SELECT *,
        sum(coalesce(above_trigger, 0)) OVER (PARTITION BY code ORDER BY year, month
                                              ROWS BETWEEN {p.acc_stress - 1} PRECEDING AND CURRENT ROW)
            AS acc_above_trigger
    FROM b_trig
),
b_cc AS (
    SELECT *,
        CASE WHEN erpi > {float(p.delta)!r} AND above_trigger = 1
              AND lag(acc_above_trigger) OVER (PARTITION BY code ORDER BY year, month) = 0
             THEN 1 ELSE 0 END AS cc,
        CASE WHEN count(erpi) OVER (PARTITION BY code) = count(*) OVER (PARTITION BY code)
             THEN max(erpi) OVER (PARTITION BY code) END AS erpi_max
    FROM b_cool
),
b_det AS (
    SELECT *, sum(cc) OVER (PARTITION BY code ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS acc_cc
    FROM b_cc
),
{name} AS (
    SELECT a.iso3c AS code, a.country, a.region, a.continent, make_date(d.year, d.month, 1) AS date,
        d.year, d.month, d.e, d.fx, d.e_sd, d.fx_sd, d.e_chg, d.fx_chg, d.erpi, d.erpi_mean, d.erpi_sd,
        d.trigger, CAST(d.above_trigger AS INTEGER) AS above_trigger,
        CAST(d.acc_above_trigger AS BIGINT) AS acc_above_trigger, CAST(d.cc AS INTEGER) AS cc,
        CAST(d.acc_cc AS BIGINT) AS acc_cc,
        CASE WHEN d.cc = 1 THEN d.erpi_max + 0.01 END AS cc_plot,
        CASE WHEN d.cc = 1 THEN CAST(d.acc_cc AS BIGINT) END AS acc_cc_plot
    FROM b_det d JOIN areas a ON d.code = a.iso2c
    WHERE d.code <> 'AN'
)"""


CRISIS_DETECTION_SQL = detection_sql(DEFAULT_PARAMS)

BASELINE_DETECTION_SQL = "WITH " + baseline_ctes() + "\nSELECT * FROM baseline"

_D = DEFAULT_PARAMS

PRESSURE_INDEX_SQL = "WITH " + PANEL_CTES + _index_ctes(_D) + """
SELECT code, year, month, e, fx, e_mean, fx_mean, e_sd, fx_sd, e_chg, fx_chg, erpi FROM idx"""

CRISIS_TRIGGER_SQL = "WITH " + PANEL_CTES + _index_ctes(_D) + """
SELECT code, year, month, erpi, erpi_mean, erpi_sd, trigger FROM trig"""

CRISIS_CANDIDATES_SQL = "WITH " + PANEL_CTES + _detector_ctes(_D) + """
SELECT code, year, month, erpi, trigger, CAST(above_trigger AS INTEGER) AS above_trigger,
       CAST(candidate AS INTEGER) AS candidate
FROM detected"""

CRISIS_COOLDOWN_SQL = "WITH " + PANEL_CTES + _detector_ctes(_D) + """
SELECT code, year, month, CAST(candidate AS INTEGER) AS candidate, CAST(acc_above_cc AS BIGINT) AS acc_above_cc,
       CAST(cc AS INTEGER) AS cc, CAST(acc_cc AS BIGINT) AS acc_cc
FROM detected"""

CRISIS_MARKERS_SQL = "WITH " + PANEL_CTES + _detector_ctes(_D) + """
SELECT code, year, month, CAST(cc AS INTEGER) AS cc, CASE WHEN cc = 1 THEN erpi + 0.01 END AS cc_plot,
       CASE WHEN cc = 1 THEN CAST(acc_cc AS BIGINT) END AS acc_cc_plot
FROM detected"""

UNDEFINED_PRESSURE_ROWS_SQL = "WITH " + PANEL_CTES + _index_ctes(_D) + """
SELECT code, year, month, e_sd, fx_sd, e_chg, fx_chg, erpi,
       CASE WHEN isinf(e_chg) OR isinf(fx_chg) THEN 'zero_level'
            WHEN e_sd IS NULL OR fx_sd IS NULL THEN 'missing_sd'
            WHEN fx_sd = 0 THEN 'flat_reserves'
            ELSE 'undefined' END AS reason
FROM idx WHERE erpi IS NULL OR isinf(erpi)"""

DETECTION_VS_BASELINE_SQL = "WITH " + monitor_ctes() + baseline_ctes(with_panel=False) + """
SELECT m.code, m.year, m.month, m.cc AS detection_cc, b.cc AS baseline_cc,
       m.erpi AS detection_erpi, b.erpi AS baseline_erpi
FROM monitor m JOIN baseline b ON m.code = b.code AND m.year = b.year AND m.month = b.month
WHERE m.cc <> b.cc"""


# ----------------------------------------------------------------------------
# Views and reports over the default monitor
# ----------------------------------------------------------------------------

_MON = "WITH " + monitor_ctes()


def _fmt(x: str, accuracy: float, decimals: int, big_mark: str = " ", prefix: str = "") -> str:
    text = f"format('{{:,.{decimals}f}}', round_even({x} / {accuracy!r}, 0) * {accuracy!r} + 0.0)"
    if big_mark != ",":
        text = f"replace({text}, ',', '{big_mark}')"
    if prefix:
        text = f"'{prefix}' || {text}"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = 'inf'::DOUBLE THEN 'inf' "
            f"WHEN {x} = '-inf'::DOUBLE THEN '-inf' ELSE {text} END")


DISPLAY_SELECT = f"""
    country, CAST(year AS VARCHAR) AS year, CAST(month AS VARCHAR) AS month,
    {_fmt('e', 0.01, 2)} AS exchange_rate,
    {_fmt('fx', 0.01, 2, ',', '$')} AS reserves,
    {_fmt('erpi', 0.001, 3)} AS pressure_index,
    {_fmt('trigger', 0.001, 3)} AS crisis_trigger,
    CAST(cc AS VARCHAR) AS currency_crisis"""

FEATURED_COUNTRY_CTE = """,
featured AS (
    SELECT a.country
    FROM (SELECT code, count(*) AS n FROM panel WHERE code <> 'AN' GROUP BY code) p
    JOIN areas a ON p.code = a.iso2c
    ORDER BY p.n DESC, a.country ASC
    LIMIT 1
),
chosen AS (SELECT * FROM monitor WHERE country = (SELECT country FROM featured))"""

WORLD_MAP_FRAMES_SQL = _MON + """
SELECT code, country, year, acc_cc AS Currency_Crisis FROM monitor WHERE month = 12"""

WORLD_TABLE_SQL = _MON + f"""
SELECT {DISPLAY_SELECT} FROM monitor"""

COUNTRY_TABLE_SQL = _MON + FEATURED_COUNTRY_CTE + f"""
SELECT {DISPLAY_SELECT.replace('country, CAST(year', 'CAST(year', 1)} FROM chosen"""

SINGLE_COUNTRY_DETECTION_SQL = _MON + FEATURED_COUNTRY_CTE + """
SELECT * FROM chosen"""

PRESSURE_SERIES_SQL = _MON + FEATURED_COUNTRY_CTE + """
SELECT date, erpi, trigger, cc_plot, acc_cc_plot, 1.1 * cc_plot AS label_y FROM chosen"""

EXCHANGE_RATE_SERIES_SQL = _MON + FEATURED_COUNTRY_CTE + """
SELECT date, e FROM chosen"""

RESERVES_SERIES_SQL = _MON + FEATURED_COUNTRY_CTE + """
SELECT date, fx FROM chosen"""

COUNTRY_SUMMARY_SQL = _MON + FEATURED_COUNTRY_CTE + """,
long AS (
    SELECT 'Date' AS variable, CAST(date - DATE '1970-01-01' AS DOUBLE) AS value FROM chosen
    UNION ALL SELECT 'Exchange Rate (LCU/USD)', e FROM chosen
    UNION ALL SELECT 'International Reserves', fx FROM chosen
    UNION ALL SELECT 'Exchange Rate Pressure Index', erpi FROM chosen
    UNION ALL SELECT 'Accumulated Crisis', CAST(acc_cc AS DOUBLE) FROM chosen
)
SELECT variable, min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS missing
FROM long GROUP BY variable"""

BROWSE_TABLE_SQL = _MON + f"""
SELECT CAST(row_number() OVER (ORDER BY m.country ASC NULLS LAST, m.year, m.month, m.code) AS INTEGER)
           AS position,
       {DISPLAY_SELECT}
FROM monitor m
ORDER BY m.country ASC NULLS LAST, m.year, m.month, m.code
LIMIT 10"""

CRISIS_CALENDAR_SQL = _MON + """
SELECT code, country, date, erpi, trigger, acc_cc FROM monitor WHERE cc = 1"""

CRISIS_COUNTS_BY_COUNTRY_SQL = _MON + """
SELECT code, any_value(country) AS country, count(*) AS months, CAST(sum(cc) AS BIGINT) AS crises,
       min(CASE WHEN cc = 1 THEN date END) AS first_crisis, max(CASE WHEN cc = 1 THEN date END) AS last_crisis
FROM monitor GROUP BY code"""

CRISIS_COUNTS_BY_CONTINENT_YEAR_SQL = _MON + """
SELECT continent, year, count(DISTINCT code) AS areas, CAST(sum(cc) AS BIGINT) AS crises,
       count(DISTINCT CASE WHEN cc = 1 THEN code END) AS areas_in_crisis
FROM monitor GROUP BY continent, year"""

SIMULTANEOUS_CRISES_SQL = _MON + """
SELECT region, date, count(DISTINCT code) AS areas, list_sort(list(DISTINCT code)) AS codes
FROM monitor WHERE cc = 1 AND region IS NOT NULL
GROUP BY region, date HAVING count(DISTINCT code) >= 2"""

LATEST_PRESSURE_STATUS_SQL = "WITH " + monitor_ctes(DEFAULT_PARAMS.with_display(None, None)) + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY year DESC, month DESC) AS rn_desc,
           max(CASE WHEN cc = 1 THEN date END) OVER (PARTITION BY code) AS last_crisis
    FROM monitor
)
SELECT r.code, r.country, r.date, r.erpi, r.trigger, r.above_trigger, r.acc_cc, r.last_crisis,
       CASE WHEN r.last_crisis IS NOT NULL THEN
            (SELECT count(*) FROM monitor m WHERE m.code = r.code AND m.date > r.last_crisis) END
           AS rows_since_crisis
FROM ranked r WHERE rn_desc = 1"""

TOP_PRESSURE_MONTHS_SQL = _MON + """,
ranked AS (
    SELECT code, date, erpi, cc, row_number() OVER (PARTITION BY code ORDER BY erpi DESC, date ASC) AS rank
    FROM monitor WHERE erpi IS NOT NULL
)
SELECT code, CAST(rank AS INTEGER) AS rank, date, erpi, cc FROM ranked WHERE rank <= 5"""

CRISIS_FREE_SPELLS_SQL = _MON + """,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY year, month)
              - row_number() OVER (PARTITION BY code, cc ORDER BY year, month) AS island
    FROM monitor
),
runs AS (
    SELECT code, island, count(*) AS quiet_rows, min(date) AS spell_start, max(date) AS spell_end
    FROM numbered WHERE cc = 0 GROUP BY code, island
)
SELECT code, quiet_rows, spell_start, spell_end FROM runs
QUALIFY row_number() OVER (PARTITION BY code ORDER BY quiet_rows DESC, spell_start ASC) = 1"""

YEAR_END_BY_CONTINENT_SQL = _MON + """
SELECT continent, year, count(*) AS areas, count(*) FILTER (WHERE acc_cc > 0) AS areas_with_crises,
       avg(acc_cc) AS mean_crises, max(acc_cc) AS max_crises
FROM monitor WHERE month = 12 GROUP BY continent, year"""

COUNTRY_LIST_SQL = "WITH " + baseline_ctes() + """
SELECT DISTINCT country FROM baseline"""

PANEL_COVERAGE_SQL = "WITH " + PANEL_CTES + """,
spans AS (
    SELECT code, min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi, count(*) AS months,
           count(*) FILTER (WHERE e IS NULL) AS e_missing, count(*) FILTER (WHERE fx IS NULL) AS fx_missing
    FROM panel GROUP BY code
)
SELECT code, make_date(CAST(lo // 12 AS BIGINT), CAST(lo % 12 + 1 AS BIGINT), 1) AS first_month,
       make_date(CAST(hi // 12 AS BIGINT), CAST(hi % 12 + 1 AS BIGINT), 1) AS last_month,
       months, hi - lo + 1 - months AS gaps, e_missing, fx_missing
FROM spans"""

CALENDAR_GAPS_SQL = "WITH " + PANEL_CTES + """,
spans AS (SELECT code, min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM panel GROUP BY code),
calendar AS (SELECT code, unnest(range(lo, hi + 1)) AS m FROM spans)
SELECT c.code, CAST(c.m // 12 AS INTEGER) AS year, CAST(c.m % 12 + 1 AS INTEGER) AS month
FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.code = c.code AND p.year * 12 + p.month - 1 = c.m)"""

SCENARIO_VALIDATION_SQL = f"""
WITH r AS (
    SELECT scenario,
        CASE WHEN sd_w IS NULL OR sd_w < 2 THEN 'sd_w'
             WHEN erpi_w IS NULL OR erpi_w < 2 THEN 'erpi_w'
             WHEN NOT {sql_is_finite('eta')} THEN 'eta'
             WHEN acc_stress IS NULL OR acc_stress < 1 THEN 'acc_stress'
             WHEN NOT {sql_is_finite('delta')} THEN 'delta'
             WHEN start IS NULL THEN 'start'
             WHEN range_from IS NOT NULL AND range_to IS NOT NULL AND range_from > range_to THEN 'range_from'
        END AS reason
    FROM scenarios
)
SELECT scenario, reason IS NULL AS valid, reason FROM r"""


def _indicator_window_sql(stat_sql: str, name: str) -> str:
    return "WITH " + CLEAN_CTES + f"""
SELECT iso2c, indicator, year, month, value, {stat_sql} AS {name}
FROM clean
WINDOW w AS (PARTITION BY iso2c, indicator ORDER BY year, month)"""


ROLLING_MEAN_SQL = _indicator_window_sql("avg(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)",
                                         "rolling_mean")
ROLLING_SD_SQL = _indicator_window_sql("stddev_samp(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)",
                                       "rolling_sd")
ROLLING_SUM_SQL = _indicator_window_sql(
    "coalesce(sum(value) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW), 0.0)", "rolling_sum")
CUMULATIVE_SUM_SQL = _indicator_window_sql("sum(value) OVER (w ROWS UNBOUNDED PRECEDING)", "running_sum")
SERIES_MAX_SQL = _indicator_window_sql(
    "CASE WHEN count(value) OVER (PARTITION BY iso2c, indicator) = count(*) OVER (PARTITION BY iso2c, indicator) "
    "THEN max(value) OVER (PARTITION BY iso2c, indicator) END", "series_max")
ROLLING_ZSCORE_SQL = _indicator_window_sql(
    "CASE WHEN stddev_samp(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 0 THEN NULL "
    "ELSE (value - avg(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) "
    "/ stddev_samp(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END", "zscore")
PCT_CHANGE_SQL = _indicator_window_sql("lag(value) OVER w", "prev_value").replace(
    "\nFROM clean\n", ",\n       " + _change("value", "lag(value) OVER w") + " AS pct_change\nFROM clean\n")
ROLLING_APPLY_SQL = _indicator_window_sql(
    "quantile_cont(value, 0.5) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)", "rolling_median")


LANDING_VOLUME_DAILY_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, indicator, count(*) AS rows,
       count(DISTINCT iso2c) AS areas
FROM observations
GROUP BY 1, 2"""


REVISION_IMPACT_SQL = "WITH " + monitor_ctes() + "," + clean_cte("f_", newest=False) + "," + panel_cte("f_") \
    + monitor_ctes(name="first_monitor", panel_ctes="", source="f_panel", pre="f_") + """
SELECT coalesce(f.code, m.code) AS code, coalesce(f.year, m.year) AS year, coalesce(f.month, m.month) AS month,
       f.cc AS cc_first, m.cc AS cc_latest
FROM first_monitor f FULL OUTER JOIN monitor m ON f.code = m.code AND f.year = m.year AND f.month = m.month
WHERE f.cc IS DISTINCT FROM m.cc"""

ACCEPTED_CRISIS_COOLDOWN_SQL = "WITH RECURSIVE " + PANEL_CTES + _detector_ctes(_D) + f""",
numbered AS (
    SELECT code, year, month, CAST(candidate AS INTEGER) AS candidate,
           row_number() OVER (PARTITION BY code ORDER BY year, month) AS rn
    FROM detected
),
walk(code, rn, cc, last_rn) AS (
    SELECT code, rn, candidate, CASE WHEN candidate = 1 THEN rn ELSE -1000000 END
    FROM numbered WHERE rn = 1
    UNION ALL
    SELECT n.code, n.rn,
           CASE WHEN n.candidate = 1 AND n.rn - w.last_rn > {_D.acc_stress} THEN 1 ELSE 0 END,
           CASE WHEN n.candidate = 1 AND n.rn - w.last_rn > {_D.acc_stress} THEN n.rn ELSE w.last_rn END
    FROM walk w JOIN numbered n ON n.code = w.code AND n.rn = w.rn + 1
)
SELECT n.code, n.year, n.month, n.candidate, CAST(w.cc AS INTEGER) AS cc,
       CAST(sum(w.cc) OVER (PARTITION BY n.code ORDER BY n.rn ROWS UNBOUNDED PRECEDING) AS BIGINT) AS acc_cc
FROM numbered n JOIN walk w ON n.code = w.code AND n.rn = w.rn"""


# ----------------------------------------------------------------------------
# Parameter sweep: one detector per valid scenario, frames sized by the row's
# scenario settings (DuckDB accepts per-row frame offsets).
# ----------------------------------------------------------------------------

SWEEP_CTES = PANEL_CTES + f""",
grid AS (
    SELECT s.* FROM scenarios s
    WHERE s.scenario IN (SELECT scenario FROM ({SCENARIO_VALIDATION_SQL}) v WHERE v.valid)
),
s_base AS (
    SELECT g.scenario, g.sd_w, g.erpi_w, g.eta, g.acc_stress, g.delta, g.range_from, g.range_to, p.*
    FROM panel p JOIN grid g ON p.year > g.start
),
s_lvl AS (
    SELECT *,
        avg(e) OVER (w ROWS BETWEEN sd_w - 1 PRECEDING AND CURRENT ROW) AS e_mean,
        avg(fx) OVER (w ROWS BETWEEN sd_w - 1 PRECEDING AND CURRENT ROW) AS fx_mean,
        stddev_samp(e) OVER (w ROWS BETWEEN sd_w - 1 PRECEDING AND CURRENT ROW) AS e_sd,
        stddev_samp(fx) OVER (w ROWS BETWEEN sd_w - 1 PRECEDING AND CURRENT ROW) AS fx_sd,
        lag(e) OVER w AS e_prev, lag(fx) OVER w AS fx_prev
    FROM s_base
    WINDOW w AS (PARTITION BY scenario, code ORDER BY year, month)
),
s_chg AS (SELECT *, {_change('e', 'e_prev')} AS e_chg, {_change('fx', 'fx_prev')} AS fx_chg FROM s_lvl),
s_raw AS (
    SELECT *, CASE WHEN fx_sd = 0 THEN NULL ELSE e_chg - (e_sd / fx_sd) * fx_chg END AS raw_erpi
    FROM s_chg WHERE e_chg IS NOT NULL AND fx_chg IS NOT NULL
),
s_idx AS (SELECT *, CASE WHEN {sql_is_nan('raw_erpi')} THEN NULL ELSE raw_erpi END AS erpi FROM s_raw),
s_st AS (
    SELECT *,
        count(*) FILTER (WHERE erpi = 'inf'::DOUBLE)
            OVER (w ROWS BETWEEN erpi_w - 1 PRECEDING AND CURRENT ROW) AS n_pinf,
        count(*) FILTER (WHERE erpi = '-inf'::DOUBLE)
            OVER (w ROWS BETWEEN erpi_w - 1 PRECEDING AND CURRENT ROW) AS n_ninf,
        avg(CASE WHEN NOT isinf(erpi) THEN erpi END)
            OVER (w ROWS BETWEEN erpi_w - 1 PRECEDING AND CURRENT ROW) AS fin_mean,
        stddev_samp(CASE WHEN NOT isinf(erpi) THEN erpi END)
            OVER (w ROWS BETWEEN erpi_w - 1 PRECEDING AND CURRENT ROW) AS fin_sd
    FROM s_idx
    WINDOW w AS (PARTITION BY scenario, code ORDER BY year, month)
),
s_stats AS (
    SELECT *,
        CASE WHEN n_pinf > 0 AND n_ninf > 0 THEN NULL WHEN n_pinf > 0 THEN 'inf'::DOUBLE
             WHEN n_ninf > 0 THEN '-inf'::DOUBLE ELSE fin_mean END AS erpi_mean,
        CASE WHEN n_pinf + n_ninf > 0 THEN NULL ELSE fin_sd END AS erpi_sd
    FROM s_st
),
s_trig AS (SELECT *, erpi_mean + eta * erpi_sd AS trigger FROM s_stats),
s_flags AS (
    SELECT *,
        CASE WHEN erpi > trigger THEN 1 WHEN erpi <= trigger THEN 0 END AS above_trigger,
        CASE WHEN erpi > trigger AND erpi > delta THEN 1 ELSE 0 END AS candidate
    FROM s_trig
),
s_cool AS (
    SELECT *,
        sum(candidate) OVER (w ROWS BETWEEN acc_stress - 1 PRECEDING AND CURRENT ROW) AS acc_above_cc,
        sum(candidate) OVER (w ROWS BETWEEN acc_stress PRECEDING AND 1 PRECEDING) AS quiet_sum
    FROM s_flags
    WINDOW w AS (PARTITION BY scenario, code ORDER BY year, month)
),
s_crisis AS (SELECT *, CASE WHEN candidate = 1 AND quiet_sum = 0 THEN 1 ELSE 0 END AS cc FROM s_cool),
s_detected AS (
    SELECT *, sum(cc) OVER (PARTITION BY scenario, code ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS acc_cc
    FROM s_crisis
),
sweep AS (
    SELECT d.scenario, {MONITOR_SELECT}
    FROM s_detected d JOIN areas a ON d.code = a.iso2c
    WHERE d.code <> 'AN'
      AND (d.range_from IS NULL OR d.year >= d.range_from)
      AND (d.range_to IS NULL OR d.year <= d.range_to)
)"""

PARAMETER_SWEEP_SQL = "WITH " + SWEEP_CTES + "\nSELECT * FROM sweep"

SWEEP_CRISIS_COUNTS_SQL = "WITH " + SWEEP_CTES + """
SELECT g.scenario, count(s.code) AS rows, coalesce(CAST(sum(s.cc) AS BIGINT), 0) AS crises,
       count(DISTINCT s.code) AS areas, count(DISTINCT CASE WHEN s.cc = 1 THEN s.code END) AS areas_with_crisis
FROM grid g LEFT JOIN sweep s ON s.scenario = g.scenario
GROUP BY g.scenario"""

SWEEP_AGREEMENT_SQL = "WITH " + SWEEP_CTES + """
SELECT code, year, month, count(*) AS scenarios, CAST(sum(cc) AS BIGINT) AS flagged,
       sum(cc) / count(*) AS share
FROM sweep GROUP BY code, year, month HAVING sum(cc) > 0"""

CRISIS_EPISODES_SQL = _MON + """,
numbered AS (
    SELECT *, coalesce(above_trigger, 0) = 1 AS breach,
           row_number() OVER (PARTITION BY code ORDER BY year, month)
           - row_number() OVER (PARTITION BY code, coalesce(above_trigger, 0) = 1 ORDER BY year, month) AS run
    FROM monitor
)
SELECT code, any_value(country) AS country, min(date) AS start, max(date) AS "end", count(*) AS months,
       max(erpi) AS peak_erpi, max(cc) = 1 AS declared
FROM numbered WHERE breach
GROUP BY code, run"""

REGIONAL_PRESSURE_SQL = _MON + f"""
SELECT region, date, count(*) AS areas,
       avg(CASE WHEN {sql_is_finite('erpi')} THEN erpi END) AS mean_erpi,
       CASE WHEN count(above_trigger) > 0
            THEN count(*) FILTER (WHERE above_trigger = 1) / count(above_trigger) END AS share_above_trigger
FROM monitor GROUP BY region, date"""
