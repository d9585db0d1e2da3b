"""fareline: Spark-native analytics for taxi and ride-hail trip data.

The package cleans metered taxi trips, labels them with zone names, reports on
popular zones, routes and tipping, fits a linear tip model with MLlib, and runs
the ride-event pipeline: trips become pickup/dropoff events, events become keyed
JSON messages, and Structured Streaming keeps a keyed event table and live
zone metrics.

Layout:

* ``sources``   - readers and writers for trip files, the zone lookup, the event
  topic and derived tables.
* ``functions`` - column expressions shared by batch and streaming code.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - whole jobs over a data folder (clean, label, report, model,
  produce events).
* ``streaming`` - the live consumer: event store, ongoing trips, window counts.
"""

__version__ = "0.1.0"
