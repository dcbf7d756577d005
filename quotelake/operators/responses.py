"""Quote-service responses: validation, wrapping into envelopes and poller health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.jsonfn import json_text_flag, with_snapshot
from quotelake.functions.timefn import instant_utc_date, instant_utc_hour
from quotelake.spec import ASSETS

_OUTER_WS = r"^[ \t\n\r]+|[ \t\n\r]+$"


def json_responses(responses: DataFrame) -> DataFrame:
    """Responses whose whole body is one JSON value (white space around it allowed).

    Trailing text, empty, cut-off, HTML and plain-text bodies are rejected; a repeated
    member name is not. The HTTP status is not looked at, so a JSON error body passes.
    """
    flagged = json_text_flag(responses, "body", "__is_json")
    return flagged.where(F.col("__is_json")).drop("__is_json")


def wrap(responses: DataFrame, at: str | None = "polled_at") -> DataFrame:
    """Envelope of each accepted response: ``{"ingested_at": <seconds>, "metrics": <body>}``.

    ``ingested_at`` is the instant in column ``at`` in whole epoch seconds, rounded down;
    with ``at=None`` it is the clock of the query (one value per query or micro-batch),
    as a live poller stamps its snapshots. The body is
    spliced in as received (outer white space trimmed): it is already known to be one
    JSON value, so re-serialising it would only cost time; a reader of the envelope sees
    every member and nested value, with the last of a repeated member winning as usual.
    """
    seconds = F.unix_seconds(F.col(at) if at else F.current_timestamp())
    body = F.regexp_replace(F.col("body"), _OUTER_WS, "")
    text = F.concat(
        F.lit('{"ingested_at": '), seconds.cast("string"), F.lit(', "metrics": '), body, F.lit("}")
    )
    return json_responses(responses).select(
        "response_id",
        seconds.alias("ingested_at"),
        F.encode(text, "UTF-8").alias("value"),
    )


def bronze_of(responses: DataFrame) -> DataFrame:
    """The Bronze rows that the envelopes of the accepted responses decode to, from one parse of each body."""
    d = F.col("d")
    return with_snapshot(responses.select("polled_at", "body")).where(d["object"]).select(
        F.unix_seconds("polled_at").alias("extraction_timestamp"), *[d[f"{a}_usd"].alias(f"{a}_price") for a in ASSETS]
    )


def delivery_audit(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Each response with how many topic messages name it, the first one's broker time and the delay.

    ``publishable`` tells whether the body is one JSON value. A publishable response without
    messages was lost, or its message does not name it. Messages are counted per poll before the join.
    """
    sent = messages.where(F.col("poll_id").isNotNull()).groupBy(F.col("poll_id").alias("response_id")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_published")
    )
    polls = json_text_flag(responses, "body", "publishable").select(
        "response_id", "poller_id", "polled_at", F.coalesce("publishable", F.lit(False)).alias("publishable")
    )
    return polls.join(sent, "response_id", "left").select(
        "response_id", "poller_id", "publishable", F.coalesce("messages", F.lit(0).cast("long")).alias("messages"),
        "first_published", (F.unix_micros("first_published") - F.unix_micros("polled_at")).alias("latency_us"),
    )


def unclaimed_messages(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """The topic messages that name no poll, or one without a response."""
    polls = responses.select(F.col("response_id").alias("poll_id"))
    return messages.join(polls, "poll_id", "left_anti").select(messages.columns)


def status_hourly(responses: DataFrame) -> DataFrame:
    """Responses and distinct pollers per UTC hour and HTTP status."""
    return (
        responses.withColumn("poll_hour", instant_utc_hour(F.col("polled_at")))
        .groupBy("poll_hour", "http_status")
        .agg(F.count(F.lit(1)).alias("responses"), F.countDistinct("poller_id").alias("pollers"))
    )


def poller_health(responses: DataFrame) -> DataFrame:
    """Per poller and UTC day: polls, failed polls (status not 200), mean and max latency."""
    return (
        responses.withColumn("poll_day", instant_utc_date(F.col("polled_at")))
        .groupBy("poller_id", "poll_day")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(F.col("http_status") != 200).alias("failures"),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )
