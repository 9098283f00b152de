"""shoplake: an e-commerce warehouse built on Spark DataFrames.

The library turns raw behaviour logs and database change records into
cleaned detail tables, current-value dimensions, order/payment wide rows and
windowed statistics, and answers serving queries on top of them.  Every
operator is a function from DataFrames to DataFrames, so the same code runs
on batch tables and, where noted, inside Structured Streaming jobs.

Layout:

* ``sources``   - readers and writers at the edges (Parquet tables, change
  envelopes, log lines, JDBC, delimited text, topic/table sinks).
* ``functions`` - column expressions (time parsing, window bounds, maps,
  keyword splitting).
* ``operators`` - the warehouse operators (routing, dimensions, joins,
  visits, bounces, windowed statistics, serving queries, sketches).
* ``plans``     - complete jobs that take ``(spark, base_dir)`` and return the
  job's result DataFrame.
* ``streaming`` - Structured Streaming forms of the jobs.
"""

__all__ = ["config"]
__version__ = "0.1.0"
