"""Query plans: reports, dashboard, catalogue, purchases, sales, ledger, analytics and audits.

Each module holds operators (DataFrames and parameters in, DataFrame out) and
``*_job(spark, tables_dir, ...)`` functions that scan the tables and run them
with default parameters.  Where a result can be stated in plain SQL, the module
also carries that SQL (DuckDB dialect) as a constant, used by the tests.
"""
