"""millistat: exact latency statistics over service logs, built on Spark DataFrames.

The library turns free-text log lines (or a structured call feed) into a typed
``calls(event_ts, api_type, millis)`` table and computes, per API, exact
daily, monthly, year-over-year and time-of-day medians, extremes, slowest-day
rankings, gap-filled grids and aligned series.  Every operator is a plain
function from DataFrame to DataFrame built from Spark's own expressions, so
Catalyst plans, prunes and distributes the work.

Layout:

* ``functions`` - column expressions: time parsing, message grammars,
  calendar parts and display labels.
* ``sources``   - readers: parquet tables, CSV log files, CSV documents held
  in a column, the synthetic load generator, and versioned table writes.
* ``operators`` - DataFrame operators: exact statistics, rankings, grids,
  series, pivots, frame schemes and saved-request selection.
* ``plans``     - runnable jobs over a folder of tables, one per report or
  ingest task.
* ``streaming`` - Structured Streaming versions of the ingest and
  statistics jobs.
"""

__version__ = "0.1.0"
