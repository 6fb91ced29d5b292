"""fleetmart: launch, payload and satellite analytics on Spark.

The package turns the raw records of a launch provider's data feed into a
star schema (staged tables, dimensions, a launch fact and a fleet forecast),
checks its data quality, and answers operational questions about launches,
boosters, payloads and the satellite fleet. Everything runs as Spark
DataFrame plans built from built-in expressions.

Layout:

* ``sources``   - declared schemas, readers, loaders and table publishing.
* ``functions`` - column expressions (JSON access, casts, dates, rounding).
* ``operators`` - generic DataFrame operators (unnesting, running totals,
  forecasting, data tests, graph components, change-log reduction).
* ``plans``     - the models and reports built from those operators.
* ``streaming`` - jobs that read the tracking feed as a stream.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
