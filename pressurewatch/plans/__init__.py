"""Composed plans built from the operators.

* ``monitor``        -- the parameterised detector with geography, the start-up
  detector and single-country monitors.
* ``views``          -- map frames, display tables, chart series, summary, paging.
* ``reports``        -- calendars, counts, episodes, regional pressure, latest
  status, coverage, data quality, revisions, approximate summaries.
* ``sweep``          -- the detector over a grid of settings in one job.
* ``maintenance``    -- bucketed tables replaced by area bucket for incremental updates.
* ``reference_sql``  -- the same results as DuckDB SQL, for tests.
"""
