"""riskcast: daily weather forecasts turned into delivery-risk tables, on Spark.

The library selects cities from a world catalog, flattens archived forecast
responses, keeps the newest forecast per city-day, scores every city-day from
0 to 100 for delivery risk, upserts the results into stored ``cities`` and
``forecasts`` tables, and answers reporting and dashboard questions on them.

Subpackages:

* ``functions`` - column expressions (bands, scores, rounding, calendar, geometry)
* ``sources``   - readers and writers (tables, CSV catalog, archive, fetch, JDBC)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - jobs that wire sources to operators, taking a data folder
* ``streaming`` - Structured Streaming ingestion, alerts and monitoring
"""

__version__ = "0.1.0"
