"""churnmart: customer-churn analytics as Spark DataFrame jobs.

From a table of sales orders the package measures each customer's recency,
frequency, spend and loyalty to a salesperson, turns those measures into 1-10
scores with data-derived equal-width bands, combines them into a churn ratio,
score and risk level, loads and refreshes a star schema, reports by year,
store and recency horizon, and segments and scores customers with MLlib.

Layout:
  sources/    reading and validating source tables, declared schemas, JDBC
  functions/  reusable column and frame helpers (current versions, exact
              distributed ranking, band edges, skew-aware joins, calendars)
  operators/  DataFrame -> DataFrame building blocks of the warehouse
  plans/      jobs over a source folder: load, refresh, reports, models
  streaming/  Structured Streaming jobs over the order feed
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
