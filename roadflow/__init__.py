"""roadflow: road-traffic speed analytics and congestion forecasting on Apache Spark.

Roadside monitors report single vehicle speeds on a message feed. roadflow turns that
feed (and an older per-minute key-value store) into a per-monitor minute history,
derives reports from it, builds lagged neighbour features, trains one speed-class
model per forecast target and answers forecast requests. Every job is a DataFrame
plan; streaming jobs use Structured Streaming with checkpoints and idempotent sinks.

Layout:

- ``functions``: column expressions (decoding, time floors, speed classes, scoring).
- ``sources``: table readers, the feed stream source and the file sinks/stores.
- ``operators``: reusable DataFrame transformations (feed, legacy store, history,
  sequences, features, models, training).
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: the continuous ingest and its derived streams.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
