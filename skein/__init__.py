"""skein: keyed event analytics, graph inference, text-to-graph extraction,
many-series forecasting and tabular classification as Spark DataFrame jobs.

Operators live in :mod:`skein.operators` and take DataFrames and column names.
Sources and sinks live in :mod:`skein.sources`, column expressions in
:mod:`skein.functions`, streaming jobs in :mod:`skein.streaming`, and named
jobs that bind operators to a folder of Parquet tables in :mod:`skein.plans`.
"""

__version__ = "0.1.0"
