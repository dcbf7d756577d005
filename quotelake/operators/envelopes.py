"""Topic messages: decoding, flattening to Bronze and validation.

Every function here is a narrow, row-wise transformation: no shuffle, so it runs the same
in a batch job over the whole topic archive and inside a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.jsonfn import STAMP_HUGE, STAMP_INTEGER, with_decoded
from quotelake.functions.timefn import usable_epoch
from quotelake.spec import ASSETS


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add struct column ``d`` holding the strictly decoded envelope of each message."""
    return with_decoded(messages, value, "d")


def flatten(messages: DataFrame, keep: tuple[str, ...] = (), volumes: bool = False) -> DataFrame:
    """One Bronze row per message: ingestion time and the three USD prices, with ``volumes`` also the 24-hour volumes.

    Unknown assets and error members are dropped; a message that cannot be
    decoded still gives a row (of nulls), so every message is counted downstream.
    ``keep`` names message columns (such as ``key``) carried along in front.
    """
    d = F.col("d")
    return decode_messages(messages).select(
        *keep,
        d["ingested_at"].alias("extraction_timestamp"),
        *[d[f"{a}_usd"].alias(f"{a}_price") for a in ASSETS],
        *[d[f"{a}_vol"].alias(f"{a}_volume") for a in ASSETS if volumes],
    )


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """The full typed envelope of each message, keyed by its topic position."""
    d = F.col("d")
    return decode_messages(messages).select(
        "topic",
        "partition",
        "offset",
        d["ingested_at"].alias("ingested_at"),
        *[d[f"{a}_{k}"].alias(f"{a}_{k}") for a in ASSETS for k in ("usd", "vol")],
    )


# Reasons, in the order they are checked, why a message cannot give a timed tick.
QUARANTINE_REASONS = ("null_value", "not_json", "bad_timestamp", "time_out_of_range")


def quarantine_reason(value: str = "value", decoded: str = "d"):
    """The first reason a decoded message is unusable, or null for a valid message."""
    d = F.col(decoded)
    return (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(~d["object"], F.lit("not_json"))
        .when(~d["stamp"].isin(STAMP_INTEGER, STAMP_HUGE), F.lit("bad_timestamp"))
        .when(
            (d["stamp"] == STAMP_HUGE) | ~usable_epoch(d["ingested_at"]),
            F.lit("time_out_of_range"),
        )
    )


def classify(messages: DataFrame) -> DataFrame:
    """Messages with their decoded envelope ``d`` and quarantine ``reason`` (null if valid)."""
    return decode_messages(messages).withColumn("reason", quarantine_reason())


def quarantined(classified: DataFrame) -> DataFrame:
    """The messages set aside, with their reason and untouched value."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "value"
    )


def valid_bronze(classified: DataFrame) -> DataFrame:
    """Bronze rows of the messages that passed validation."""
    d = F.col("d")
    return classified.where(F.col("reason").isNull()).select(
        d["ingested_at"].alias("extraction_timestamp"),
        *[d[f"{a}_usd"].alias(f"{a}_price") for a in ASSETS],
    )


def restamped(classified: DataFrame) -> DataFrame:
    """The messages whose only fault is their time, with their arrival time in its place.

    One row per message: its ``topic``, ``partition`` and ``offset``, the new ``ingested_at`` and the new
    ``value``. The time is added as the object's last member, which counts if a name is repeated,
    so all else stays as it was sent.
    """
    space = F.lit(" \t\n\r")
    text = F.rtrim(F.make_valid_utf8(F.col("value").cast("string")), space)
    members = F.rtrim(F.left(text, F.length(text) - 1), space)
    comma = F.when(F.ltrim(members, space) == "{", "").otherwise(", ")
    seconds = F.unix_seconds("timestamp")
    value = F.concat(members, comma, F.lit('"ingested_at": '), seconds.cast("string"), F.lit("}"))
    return classified.where(F.col("reason").isin("bad_timestamp", "time_out_of_range")).select(
        "topic", "partition", "offset", seconds.alias("ingested_at"), F.encode(value, "UTF-8").alias("value")
    )
