"""landfall: batch and streaming ETL jobs for store foot traffic, member profiles and landed CSV
exports, written as plain Spark DataFrame plans.

Sub-packages:

* ``sources``   -- readers: CSV files and landed objects, catalog tables, key-value items, SQL.
* ``sinks``     -- writers: CSV folders, partitioned datasets, catalog tables, keyed snapshots.
* ``functions`` -- column expressions (CSV record splitting, typed-item access, text cleanup).
* ``operators`` -- reusable DataFrame operators (mappings, reconciliation, skew-safe top-k,
  previous-row lookup, connected components, per-key latest row).
* ``plans``     -- the named jobs and reports, each a function of (spark, tables).
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
