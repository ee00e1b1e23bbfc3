"""storeledger: retail sales, customer, stock and demand analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, so plans compose
lazily and Catalyst sees the whole job. The packages are:

- ``functions``: column-level helpers (text cleaning, date parsing, decimal
  arithmetic, row digests) and the business rule tables.
- ``sources``: readers for stored tables, landed POS API pages and order
  spreadsheets.
- ``operators``: staging models, marts, merges, forecasting and data-quality
  checks.
- ``streaming``: Structured Streaming sync jobs over landed API pages.
- ``plans``: the jobs that wire operators into the published tables and
  reports, each a function of ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
