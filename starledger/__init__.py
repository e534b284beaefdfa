"""starledger: a Spark-native sales warehouse and analytics library.

The library reads the raw extracts of two order systems, builds a star
schema (six dimensions and an order-line fact), conforms the second
system into the same star, and answers the usual business questions as
lazy DataFrames: KPIs, rankings, revenue breakdowns and monthly revenue
forecasts, for one series or thousands in parallel.

Sub-packages:

* ``sources``   - declared-schema readers and writers (Parquet, CSV, JDBC,
                  warehouse tables).
* ``functions`` - column expressions (line totals, month starts, KPI text).
* ``operators`` - reusable DataFrame operators (dense surrogate keys,
                  dimension lookups, top-k, shares, series gap filling,
                  trend and growth fits).
* ``plans``     - the queries and jobs built from those operators.
* ``streaming`` - Structured Streaming jobs over the order extracts.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
