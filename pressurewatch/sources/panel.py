"""Indicator lookup and the monthly panel of exchange rate ``e`` and reserves ``fx``.

The two indicators are found in the catalog by their exact descriptions.  The
panel has one row per (code, year, month) for which at least one of them has a
clean row; absent months stay absent (detector windows count rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressurewatch.functions import nan_to_null, period_month, period_year
from pressurewatch.sources import ingest

# Exact catalog descriptions of the two indicators the detector uses, with the
# symbol each becomes: the end-of-period exchange rate (local currency per US
# dollar) and total international reserves in US dollars.
INDICATOR_DESCRIPTIONS = {
    "e": "Exchange Rates, Domestic Currency per U.S. Dollar, End of Period, Rate",
    "fx": "Total International Reserves, US Dollars (gold at 35 SDRs per ounce)",
}


def indicator_lookup(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose description equals one of the two texts exactly, with their symbol."""
    symbol = None
    for sym, text in INDICATOR_DESCRIPTIONS.items():
        cond = F.col("description") == F.lit(text)
        symbol = F.when(cond, F.lit(sym)) if symbol is None else symbol.when(cond, F.lit(sym))
    return catalog.select("codes", "description", symbol.alias("symbol")).filter(F.col("symbol").isNotNull())


def resolve_indicator_codes(catalog: DataFrame) -> dict[str, list[str]]:
    """Symbol -> indicator codes.

    The matched rows are a handful of catalog entries, so they are brought to the
    driver and used as literals: the observation scan then filters on them.
    """
    rows = indicator_lookup(catalog).collect()
    codes: dict[str, list[str]] = {sym: [] for sym in INDICATOR_DESCRIPTIONS}
    for row in rows:
        codes[row["symbol"]].append(row["codes"])
    return codes


def _symbol_value(codes: list[str], oldest: bool = False):
    hit = F.col("indicator").isin(codes) if codes else F.lit(False)
    pick = F.min_by if oldest else F.max_by
    return pick(F.when(hit, F.col("value")), F.when(hit, F.col("revision")))


def panel_from_good_rows(good: DataFrame, codes: dict[str, list[str]], oldest: bool = False) -> DataFrame:
    """Panel from good monthly rows of any vintage, in one aggregation.

    Per (code, year, month) each symbol takes the value of its highest revision
    (its lowest with ``oldest=True``: first-published values), so deduplication
    and the pivot share one shuffle.
    """
    wanted = codes["e"] + codes["fx"]
    return (
        good.filter(F.col("indicator").isin(wanted))
        .groupBy(F.col("iso2c").alias("code"), "year", "month")
        .agg(
            nan_to_null(_symbol_value(codes["e"], oldest)).alias("e"),
            nan_to_null(_symbol_value(codes["fx"], oldest)).alias("fx"),
        )
    )


def panel_both_vintages(good: DataFrame, codes: dict[str, list[str]]) -> DataFrame:
    """Newest (``e``, ``fx``) and first-published (``e_first``, ``fx_first``) values per
    (code, year, month) in one aggregation, so both panels share one scan and shuffle."""
    wanted = codes["e"] + codes["fx"]
    return (
        good.filter(F.col("indicator").isin(wanted))
        .groupBy(F.col("iso2c").alias("code"), "year", "month")
        .agg(
            nan_to_null(_symbol_value(codes["e"])).alias("e"),
            nan_to_null(_symbol_value(codes["fx"])).alias("fx"),
            nan_to_null(_symbol_value(codes["e"], oldest=True)).alias("e_first"),
            nan_to_null(_symbol_value(codes["fx"], oldest=True)).alias("fx_first"),
        )
    )


def panel_from_clean(clean: DataFrame, codes: dict[str, list[str]]) -> DataFrame:
    """Panel from an already deduplicated clean table."""
    return panel_from_good_rows(clean, codes)


def scoped_good_rows(observations: DataFrame, codes: dict[str, list[str]]) -> DataFrame:
    """Good monthly rows of the two indicators only (the filter reaches the scan)."""
    wanted = codes["e"] + codes["fx"]
    scoped = observations.filter(F.col("indicator").isin(wanted) if wanted else F.lit(False))
    return ingest.good_monthly(scoped)


def build_panel(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Landed observations and catalog -> panel ``code, year, month, e, fx``.

    The indicator codes become literal filters, so Parquet row groups of other
    indicators and frequencies are skipped at the scan.
    """
    codes = resolve_indicator_codes(catalog)
    wanted = codes["e"] + codes["fx"]
    scoped = observations.filter(F.col("indicator").isin(wanted) if wanted else F.lit(False))
    return panel_from_good_rows(ingest.good_monthly(scoped), codes)


def normalize_panel(raw_wide: DataFrame, e_column: str = "ENDE_XDC_USD_RATE",
                    fx_column: str = "RAFA_G_USD") -> DataFrame:
    """A wide download (``iso2c, year_month`` and one column per indicator) as the panel.

    Renames the area code to ``code`` and the two indicator columns to ``e`` and
    ``fx``, parses the period and turns NaN into null.  Rows without a valid
    year and month are dropped.
    """
    ym = F.col("year_month")
    out = raw_wide.select(
        F.col("iso2c").alias("code"),
        period_year(ym).alias("year"),
        period_month(ym).alias("month"),
        nan_to_null(raw_wide[f"`{e_column}`"].cast("double")).alias("e"),
        nan_to_null(raw_wide[f"`{fx_column}`"].cast("double")).alias("fx"),
    )
    return out.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
