"""Landed inputs, ingestion, the monthly panel and sinks.

* ``tables``         -- readers with declared schemas and a filtered observation scan.
* ``ingest``         -- period parsing, quarantine, newest/oldest vintage selection.
* ``panel``          -- indicator lookup by description, the panel, wide-table input.
* ``sinks``          -- whole-table writes, read-back, CSV export, path checks.
* ``reference_sql``  -- the same rules as DuckDB SQL, for tests.
"""
