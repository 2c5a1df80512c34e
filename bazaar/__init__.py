"""bazaar: retail analytics for an online shop, written as Spark DataFrame jobs.

The package loads the shop's landed source tables into typed tables, builds a
star schema (customer and product dimensions with spend, payment, sales and
profit summaries), applies batched change feeds, keeps a type-2 customer
history, and reports on data quality. Every function takes and returns Spark
DataFrames, so Catalyst plans the whole job and the work runs on the executors.

Layout:

* ``bazaar.sources``    reading sources and seeds, writing tables and CSV
* ``bazaar.functions``  column expressions (ages, recomputed totals, names)
* ``bazaar.operators``  DataFrame-to-DataFrame building blocks
* ``bazaar.plans``      complete jobs of ``(spark, source_dir)``
* ``bazaar.streaming``  Structured Streaming versions of the feed jobs
"""

__all__ = ["schemas", "session"]
