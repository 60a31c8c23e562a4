"""tradeflow: sales, ledger and stock analytics for a wholesale trader, built on Spark DataFrames.

The package is organised by what a piece of code does:

- ``sources``: reading the trading tables, delimited and XML file exchange, versioned snapshots.
- ``functions``: column expressions (money, dates, JSON fields).
- ``operators``: reusable DataFrame operators (de-duplication, global ordering, top-k,
  reshaping, data modification, integrity checks).
- ``plans``: the named reports and jobs, each a function ``(spark, tables_dir) -> DataFrame``.
- ``streaming``: Structured Streaming jobs that keep results current as rows arrive.
"""

__version__ = "0.1.0"
