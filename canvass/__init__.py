"""Election-turnout analytics on Spark.

Turns periodic county ballot-count deliveries into map-ready precinct and
vote-center layers, reconciles them with registrations and boundaries,
reports every rejected record, and tracks county totals across snapshots.

Layout:
  functions/  Column expressions (keys, percentages, labels, names, times).
  operators/  DataFrame -> DataFrame building blocks.
  sources/    Readers for delivered archives, shapefiles, GeoJSON, workbooks.
  sinks/      GeoJSON layers, versioned snapshots, history store.
  plans/      End-to-end jobs taking (spark, base_dir).
  streaming/  Continuous refresh with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
