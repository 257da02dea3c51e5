"""shoplens: member analytics for an online shop, written as Spark DataFrame jobs.

The library turns the shop's raw tables (members, orders and their goods, coupons and
coupon grants, deliveries, feedback, funnel actions, a search log and loose user
documents) into dashboard reports, a wide per-member tag table, search-term rankings,
date clean-up jobs and streaming versions of the daily reports.

Layout:

* ``sources``   -- reading tables with their declared schemas, the raw search log, user
  documents, JSON-lines and document sinks, load-time validation.
* ``functions`` -- Column expressions shared by the jobs (missing-value markers, log
  fields, word matching, JSON field decoding, date layouts and calendar labels).
* ``operators`` -- reusable relational building blocks (exact top-k pair counting,
  connected components, sketches with exact small groups, key-hashed sampling,
  shared checkpoint folders).
* ``plans``     -- the jobs themselves: functions from DataFrames to a DataFrame, plus a
  ``run_*`` wrapper per job that takes ``(spark, folder)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
