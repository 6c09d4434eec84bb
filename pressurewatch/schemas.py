"""Declared schemas of the landed tables and the published outputs."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


OBSERVATIONS = _schema(
    ("iso2c", StringType()),
    ("year_month", StringType()),
    ("indicator", StringType()),
    ("freq", StringType()),
    ("value", DoubleType()),
    ("revision", LongType()),
    ("loaded_at", TimestampType()),
)

AREAS = _schema(
    ("iso2c", StringType()),
    ("iso3c", StringType()),
    ("country", StringType()),
    ("region", StringType()),
    ("continent", StringType()),
)

INDICATOR_CATALOG = _schema(("codes", StringType()), ("description", StringType()))

SCENARIOS = _schema(
    ("scenario", StringType()),
    ("sd_w", IntegerType()),
    ("erpi_w", IntegerType()),
    ("eta", DoubleType()),
    ("acc_stress", IntegerType()),
    ("delta", DoubleType()),
    ("start", IntegerType()),
    ("range_from", IntegerType()),
    ("range_to", IntegerType()),
)

CLEAN_OBSERVATIONS = _schema(
    ("iso2c", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("indicator", StringType()),
    ("value", DoubleType()),
    ("revision", LongType()),
    ("loaded_at", TimestampType()),
)

QUARANTINE = StructType(OBSERVATIONS.fields + [StructField("reason", StringType(), True)])

PANEL = _schema(
    ("code", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("e", DoubleType()),
    ("fx", DoubleType()),
)

MONITOR = _schema(
    ("code", StringType()),
    ("country", StringType()),
    ("region", StringType()),
    ("continent", StringType()),
    ("date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("e", DoubleType()),
    ("fx", DoubleType()),
    ("e_mean", DoubleType()),
    ("fx_mean", DoubleType()),
    ("e_sd", DoubleType()),
    ("fx_sd", DoubleType()),
    ("e_chg", DoubleType()),
    ("fx_chg", DoubleType()),
    ("erpi", DoubleType()),
    ("erpi_mean", DoubleType()),
    ("erpi_sd", DoubleType()),
    ("trigger", DoubleType()),
    ("above_trigger", IntegerType()),
    ("cc", IntegerType()),
    ("acc_above_cc", LongType()),
    ("acc_cc", LongType()),
    ("cc_plot", DoubleType()),
    ("acc_cc_plot", LongType()),
    ("std_e", DoubleType()),
    ("std_fx", DoubleType()),
)

BASELINE = _schema(
    ("code", StringType()),
    ("country", StringType()),
    ("region", StringType()),
    ("continent", StringType()),
    ("date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("e", DoubleType()),
    ("fx", DoubleType()),
    ("e_sd", DoubleType()),
    ("fx_sd", DoubleType()),
    ("e_chg", DoubleType()),
    ("fx_chg", DoubleType()),
    ("erpi", DoubleType()),
    ("erpi_mean", DoubleType()),
    ("erpi_sd", DoubleType()),
    ("trigger", DoubleType()),
    ("above_trigger", IntegerType()),
    ("acc_above_trigger", LongType()),
    ("cc", IntegerType()),
    ("acc_cc", LongType()),
    ("cc_plot", DoubleType()),
    ("acc_cc_plot", LongType()),
)

MAP_FRAMES = _schema(
    ("code", StringType()),
    ("country", StringType()),
    ("year", IntegerType()),
    ("Currency_Crisis", LongType()),
)

DISPLAY_TABLE = _schema(
    ("country", StringType()),
    ("year", StringType()),
    ("month", StringType()),
    ("exchange_rate", StringType()),
    ("reserves", StringType()),
    ("pressure_index", StringType()),
    ("crisis_trigger", StringType()),
    ("currency_crisis", StringType()),
)

SCENARIO_CHECK = _schema(("scenario", StringType()), ("valid", BooleanType()), ("reason", StringType()))

COUNTRY_LIST = _schema(("country", StringType()))
