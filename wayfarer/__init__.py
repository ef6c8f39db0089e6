"""wayfarer: a Spark-native warehouse for a travel-planning app.

The package turns the app's operational tables (destinations, their media,
facilities and addresses, users, routes and route stops) into two star
schemas, checks them, publishes them as repeatable full refreshes, and
answers dashboard and analysis questions on top of them.  Every transform is
a lazy DataFrame plan, so Spark's optimizer prunes columns, pushes filters
into the Parquet scans and chooses join strategies at run time.

Layout:

* ``sources``    - reading, validating, staging and writing tables
* ``functions``  - column expressions (date parts, text keys, distances)
* ``operators``  - reusable DataFrame operators (joins, quality checks,
  ordered sequences, sessions, graphs, spatial neighbours)
* ``plans``      - the warehouse tables, dashboard metrics and analyses
* ``streaming``  - Structured Streaming versions of the live metrics
* ``queries``    - one runnable function per named query, ``(spark, base)``
"""

__all__ = ["session", "queries"]
