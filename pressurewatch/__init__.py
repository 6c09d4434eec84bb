"""pressurewatch: currency-crisis monitoring on Spark.

From monthly exchange rates and international reserves per area, the library
computes rolling level statistics, an exchange rate pressure index (ERPI), an
adaptive crisis trigger, crisis months and their running count, attaches area
geography and produces the series, map frames, summaries and display tables a
monitoring dashboard shows.  Everything is expressed with the DataFrame API so
Catalyst plans it and the work scales with the number of series.

Layout:

* ``functions``  -- Column -> Column helpers (period parsing, guarded arithmetic,
  number formatting).
* ``operators``  -- DataFrame -> DataFrame building blocks (rolling windows, the
  detector stages, geography joins, summaries).
* ``sources``    -- landed tables with declared schemas, ingestion with
  quarantine, the monthly panel, sinks.
* ``plans``      -- composed jobs: the detector, its views, reports, parameter
  sweeps and incremental maintenance.
* ``streaming``  -- Structured Streaming jobs that keep the tables current.
* ``jobs``       -- one entry point per job taking ``(spark, data_dir)``.
"""

from pressurewatch.params import BASELINE_PARAMS, DEFAULT_PARAMS, DetectorParams

__all__ = ["BASELINE_PARAMS", "DEFAULT_PARAMS", "DetectorParams"]
