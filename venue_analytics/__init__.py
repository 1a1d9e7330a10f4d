"""Venue analytics on Spark.

Loading, cleaning and reporting jobs for a chain of venues (spas, water parks,
fitness clubs) expressed as DataFrame operators.  Every operator takes and
returns Spark DataFrames, keys its work by ``club_id`` so that one run covers
all venues, and leaves the physical plan to Catalyst and adaptive execution.

Sub-packages:

* ``functions`` – column expressions (parsing of feed text, calendar helpers,
  ticket types, text matching).
* ``sources`` – reading the input tables and feeds, request windows, the
  request ledger, and writing stored tables.
* ``operators`` – reusable DataFrame transformations (flattening receipts,
  cleaning visits, classifying revenue, occupancy, ranking, clustering).
* ``plans`` – end-to-end jobs over a folder of input tables.
* ``streaming`` – the same loads and counters as Structured Streaming queries.
"""

__all__ = ["session"]
