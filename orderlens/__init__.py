"""orderlens: audit, clean and report on retail order lines with Spark.

The library is a set of plain functions over DataFrames:

* ``orderlens.sources``   read the raw tables and the delivered CSV feed, write results
* ``orderlens.functions`` column expressions (date, amount and postal-code parsing, ratios)
* ``orderlens.operators`` generic, reusable DataFrame operators (duplicates, dependency
  violations, canonical maps, outliers, surrogate keys, connected components, ...)
* ``orderlens.plans``     the jobs: raw-table audit, clean build, verification, KPIs,
  report and business-question tables
* ``orderlens.streaming`` incremental jobs over the delivered feed
"""

__version__ = "0.1.0"
