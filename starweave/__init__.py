"""starweave: order-star flattening, rollups and reports as Spark DataFrame jobs.

The library turns a normalized order star (regions, nations, customers,
suppliers, parts, offers, orders, order lines) into one wide fact table, lays
that table out as delimited text or month-partitioned Parquet, pre-aggregates
it into time-bucketed rollups, and answers pricing, shipping and slice reports
from either form. A second source, a feed of page-edit events as JSON lines,
is validated, normalized and rolled up in batch or as a stream.

Every job is a function from DataFrames (or a base folder) to a DataFrame made
of Spark built-ins, so Catalyst plans it and executors run it; no table rows
pass through Python.

Sub-packages:

* ``sources``   - reading the extracts, delimited text, JSON feeds, layouts.
* ``functions`` - column expressions: dates, intervals, money measures.
* ``operators`` - reusable table operators: flattening joins, rollups,
  top-k, upserts, segment writers.
* ``plans``     - the named jobs and reports built from the operators.
* ``streaming`` - the streaming edit rollup.
"""

__version__ = "0.1.0"
