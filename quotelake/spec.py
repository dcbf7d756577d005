"""Names and schemas shared by every layer of the quote pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The three assets the quote service is polled for, in the order their columns appear.
ASSETS: tuple[str, ...] = ("bitcoin", "ethereum", "solana")
CURRENCY = "usd"
# Volume member name inside each asset's quote; solana's is sometimes sent under a second name.
VOLUME = "usd_24h_vol"
SOLANA_VOLUME_ALIAS = "solana_24h_vol"

TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type")

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [T.StructField("extraction_timestamp", T.LongType())]
    + [T.StructField(f"{a}_price", T.DoubleType()) for a in ASSETS]
)

# Bronze with the 24-hour volumes, which files written before they were kept lack.
WIDE_BRONZE_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField(f"{a}_volume", T.DoubleType()) for a in ASSETS]
)

BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)
GOLD_COLUMNS = (
    ("trend_hour",)
    + tuple(f"avg_{a}_price" for a in ASSETS)
    + ("total_heartbeat_ticks_received",)
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("poller_id", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [T.StructField("trend_hour", T.TimestampNTZType())]
    + [T.StructField(f"avg_{a}_price", T.DoubleType()) for a in ASSETS]
    + [T.StructField("total_heartbeat_ticks_received", T.LongType())]
)
