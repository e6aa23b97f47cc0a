"""stockwise: retail pharmacy inventory analytics on Apache Spark.

Reports, dashboard datasets, catalogue and supplier lookups, set-based posting of
purchase and sale documents into a batch-level stock ledger, data-quality audits
and Structured Streaming forms of the posting and dashboard jobs.  Every operator
is a function from DataFrames (plus explicit parameters such as ``as_of``) to a
DataFrame, built from Spark's own column functions, joins, windows and streams.
"""

__version__ = "0.1.0"
