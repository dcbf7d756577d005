"""Market-quote telemetry on Spark.

Quote snapshots are wrapped in JSON envelopes and published to a topic, decoded into an
append-only Bronze lake, cleaned into a typed Silver series and rolled up into an hourly
Gold mart that dashboards read. Every step is a DataFrame transformation, so the same
code runs as a batch job or inside a Structured Streaming query.
"""

__version__ = "0.1.0"
