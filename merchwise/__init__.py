"""merchwise: weekly retail merchandising analytics on Apache Spark.

The package turns a weekly sales-and-stock fact, a product master, style
images and purchase orders into best-seller reports and related
merchandising analytics.  Every step is a DataFrame operator built from
Spark's own functions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles.

Layout:

* ``sources`` / ``sinks``  - reading the four tables (Parquet, catalog, JDBC)
  and publishing results (Parquet snapshots, JSON).
* ``functions``            - column expressions: exact rounding, net sums and
  the report's derived metrics.
* ``operators``            - filters, joins, aggregates, rankings and data
  quality checks over DataFrames.
* ``plans``                - complete reports and analyses built from the
  operators.
* ``streaming``            - Structured Streaming ingestion and running totals.
* ``jobs``                 - one entry point per job, taking a SparkSession and
  the folder holding the tables.
"""

__version__ = "0.1.0"
