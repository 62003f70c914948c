"""Foreign-trade and macro-indicator analytics on Spark.

Landed report sheets, HTML statistics pages and JSON rate feeds become tidy
bronze, silver and gold tables through composable DataFrame operators:

* ``macrotrade.functions`` - column expressions (label clean-up, number and
  date parsing).
* ``macrotrade.operators`` - DataFrame-to-DataFrame operators (sheet
  reshaping, decumulation, as-of join, incremental loads, data checks).
* ``macrotrade.sources`` - readers for landed tables, HTML pages, workbooks
  and seed CSV files.
* ``macrotrade.plans`` - the bronze, silver and gold builds and the reports
  built on them; every plan takes ``(spark, root)`` where ``root`` is the
  folder holding the landed Parquet tables.
* ``macrotrade.streaming`` - Structured Streaming ingest of the same inputs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
