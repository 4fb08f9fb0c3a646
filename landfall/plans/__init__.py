"""Named jobs and reports.

Each report has a DataFrame-level function over its input tables and a ``run_<name>(spark,
tables_dir)`` entry point that loads the tables it needs. Where a report's result can be stated in
SQL, a ``<NAME>_SQL`` constant beside it gives that statement for DuckDB over the same tables; the
tests compare the two.
"""
