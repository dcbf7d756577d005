"""End-to-end batch runs from raw inputs to the hourly Gold mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.envelopes import classify, flatten, quarantined, restamped, valid_bronze
from quotelake.operators.layers import gold, silver
from quotelake.operators.responses import bronze_of
from quotelake.sources import lake, topic


def messages_to_gold(messages: DataFrame) -> DataFrame:
    """Decode, flatten, clean and aggregate topic messages into Gold.

    Decoding and cleaning are narrow; the only shuffle is the hourly aggregation, after
    map-side partial aggregation.
    """
    return gold(silver(flatten(messages)))


def responses_to_gold(responses: DataFrame) -> DataFrame:
    """Accept quote-service responses and roll up the ticks that their envelopes carry into Gold."""
    return gold(silver(bronze_of(responses)))


def distinct_ticks(messages: DataFrame) -> DataFrame:
    """Bronze rows of the topic with each distinct (key, value) message counted once.

    Null keys equal null keys, so messages with a null value count once per key. The
    messages are decoded first (narrow) and repeats are then removed on the key and the
    SHA-256 of the value: the shuffle carries a 32-byte digest and four numbers instead
    of message bodies of up to tens of kilobytes, and ``dropDuplicates`` still removes
    repeats map-side before it.
    """
    keyed = messages.select("key", "value", F.sha2(F.col("value"), 256).alias("value_sha"))
    return flatten(keyed, keep=("key", "value_sha")).dropDuplicates(["key", "value_sha"]).drop(
        "key", "value_sha"
    )


def deduplicated_gold(messages: DataFrame) -> DataFrame:
    """Gold from the topic with producer resends counted once."""
    return gold(silver(distinct_ticks(messages)))


def triage(messages: DataFrame, quarantine_path: str, bronze_path: str) -> None:
    """Validate a batch of messages: bad ones, with their reason, are appended to the
    quarantine table and only valid ones are appended to Bronze.

    Each write decodes the messages itself, which costs less than storing their bodies in between.
    """
    classified = classify(messages)
    quarantined(classified).write.mode("append").parquet(quarantine_path)
    valid_bronze(classified).write.mode("append").parquet(bronze_path)


ORIGIN = ("from_topic", "from_partition", "from_offset")


def republish_untimed(messages: DataFrame, path: str, name: str = "market_quotes") -> None:
    """Publish the messages without a usable time again, stamped with their arrival, to the topic archive at ``path``.

    Each new message carries its original's place, and an original that the archive has already is left out, so
    the job can be run again. The archive has one writer at a time.
    """
    spark = messages.sparkSession
    place = ("topic", "partition", "offset")
    rescued = restamped(classify(messages)).dropDuplicates(place).withColumnsRenamed(dict(zip(place, ORIGIN)))
    if lake.exists(spark, path):
        rescued = rescued.join(spark.read.parquet(path).select(*ORIGIN), [*ORIGIN], "left_anti")
    topic.as_messages(rescued, name, (*ORIGIN, "ingested_at")).write.mode("append").parquet(path)
