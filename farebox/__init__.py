"""farebox: transit billing and reporting on Spark.

The package turns the bulk loads of a public-transport operator (fare zones,
stations, lines, riders, offers, subscriptions, staff contracts and the raw
tap-in feed) into validated tables, priced trips, monthly bills, audit logs
and reports. Every job is a Spark DataFrame plan; nothing loops over rows on
the driver.

Layout:

* ``sources``   – table schemas, typed loading and the Parquet sink.
* ``functions`` – column helpers: text order, money, fares, dates, ids.
* ``operators`` – the business operators (admission, billing, views, commands).
* ``plans``     – runnable jobs of ``(spark, tables_dir)`` that load the tables,
  apply the operators and write their outputs.
* ``streaming`` – the same operators fed by Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
