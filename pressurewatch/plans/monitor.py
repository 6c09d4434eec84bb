"""The monitor table: the parameterised detector with geography, and the
start-up (baseline) detector.

``crisis_detection`` is the flagship: panel -> detector -> drop 'AN' -> area join
-> month-start date -> display years.  The display filter runs last, so crisis
counts still include crises before the displayed years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressurewatch import schemas
from pressurewatch.operators import detect, geography
from pressurewatch.params import BASELINE_PARAMS, DEFAULT_PARAMS, DetectorParams

MONITOR_COLUMNS = [f.name for f in schemas.MONITOR.fields]
BASELINE_COLUMNS = [f.name for f in schemas.BASELINE.fields]


def publishable(detected: DataFrame, areas: DataFrame) -> DataFrame:
    """Drop 'AN', attach geography and the month-start date."""
    return geography.with_month_start(geography.attach_areas(geography.exclude_codes(detected), areas))


def crisis_detection(panel: DataFrame, areas: DataFrame, params: DetectorParams = DEFAULT_PARAMS,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """The monitor table for one parameter set (validated first).

    ``keep`` names extra panel columns carried through to the output.
    """
    params.validate()
    detected = detect.detect(panel, params)
    out = geography.filter_year_range(publishable(detected, areas), params.range_from, params.range_to)
    return out.select(*MONITOR_COLUMNS, *keep)


def baseline_detection(panel: DataFrame, areas: DataFrame, params: DetectorParams = BASELINE_PARAMS) -> DataFrame:
    """The start-up detector over all years (no display filter)."""
    params.validate()
    detected = detect.detect_baseline(panel, params)
    return publishable(detected, areas).select(*BASELINE_COLUMNS)


def restrict_to_country(panel: DataFrame, areas: DataFrame, country: str) -> DataFrame:
    """Panel rows of the areas carrying ``country`` as name, found before any window.

    A semi-join against the (filtered) area table, so a single-country view reads
    and sorts only that country's series.
    """
    chosen = areas.filter(F.col("country") == F.lit(country)).select(F.col("iso2c").alias("code"))
    return panel.join(chosen, "code", "left_semi")


def single_country_detection(panel: DataFrame, areas: DataFrame, country: str,
                             params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """crisis_detection restricted to one country name, computed for that country only."""
    params.validate()
    scoped = restrict_to_country(panel, areas, country)
    return geography.filter_country(crisis_detection(scoped, areas, params), country)
