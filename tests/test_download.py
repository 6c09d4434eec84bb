"""Reading CSV: wide downloads as the panel, and landed tables."""

import pytest

from pressurewatch import jobs
from pressurewatch.sources import sinks, tables

# made-up area codes with characters that CSV could lose
CODES = ["NA", "na", " x ", 'a,b', 'say "so"', "\\"]


def test_download_keeps_codes_and_numbers(spark, tmp_path):
    rows = [(c, "2001-03", 0.1 + i, None if i else 1e-300, 7.0) for i, c in enumerate(CODES)]
    rows += [("NA", "1949-12", 1.0, 1.0, 1.0), ("NA", "2001-13", 1.0, 1.0, 1.0), (None, "2001-03", 1.0, 1.0, 1.0), ("", "2001-03", 1.0, 1.0, 1.0), ("NA", "2002-01", None, None, 1.0)]
    wide = spark.createDataFrame(rows, "iso2c string, year_month string, `RATE.E` double, FX double, other double")
    sinks.export_csv(wide, f"{tmp_path}/wide", {})
    read = lambda **chosen: sorted(tuple(r) for r in jobs.import_download(spark, f"{tmp_path}/wide", f"{tmp_path}/panel", "RATE.E", "FX", **chosen).collect())
    expected = [(c, 2001, 3, 0.1 + i, None if i else 1e-300) for i, c in enumerate(CODES)] + [("NA", 2002, 1, None, None)]
    assert read() == sorted(expected)
    assert read(areas=["NA"], last_year=2001) == [("NA", 2001, 3, 0.1, 1e-300)]
    assert read(areas=["NA"], first_year=None, last_year=1949) == [("NA", 1949, 12, 1.0, 1.0)]
    with pytest.raises(ValueError, match="no column GOLD"):
        tables.read_download(spark, f"{tmp_path}/wide", "RATE.E", "GOLD")


def test_landed_tables_as_csv_give_the_same_panel(spark, small_dir, tmp_path):
    for name in ("observations", "indicator_catalog"):
        sinks.export_csv(tables.read_table(spark, small_dir, name), f"{tmp_path}/{name}.csv", {})
    rows = lambda data_dir: sorted(map(str, jobs.panel(spark, data_dir, first_year=2010).collect()))
    assert rows(str(tmp_path)) == rows(small_dir)
