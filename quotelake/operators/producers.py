"""Per-producer (poller) views of the topic: heartbeats, freshness, trends, agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.money import cent_means, is_finite, round_cents
from quotelake.functions.timefn import (
    epoch_hour,
    epoch_to_ntz,
    ntz_hours_between,
    ntz_plus_hours,
    usable_epoch,
)
from quotelake.operators.envelopes import flatten
from quotelake.spec import ASSETS


def producer_ticks(messages: DataFrame) -> DataFrame:
    """Silver ticks of the topic with their ``producer`` (the key as text) and ``trend_hour``.

    Messages without a usable time are dropped, as Silver does; keyless ones keep a null
    producer and form one group of their own.
    """
    bronze = flatten(messages, keep=("key",))
    ts = F.col("extraction_timestamp")
    return bronze.where(usable_epoch(ts)).select(
        F.col("key").cast("string").alias("producer"),
        epoch_to_ntz(ts).alias("extracted_at"),
        epoch_hour(ts).alias("trend_hour"),
        *[round_cents(F.col(f"{a}_price")).alias(f"{a}_usd") for a in ASSETS],
    )


def hourly_heartbeats(ticks: DataFrame) -> DataFrame:
    """Per producer and hour: ticks and ticks with all three prices null.

    A hot producer is no problem: counts combine map-side, so each task ships one row
    per (producer, hour) it saw.
    """
    empty = F.col("bitcoin_usd").isNull()
    for a in ASSETS[1:]:
        empty = empty & F.col(f"{a}_usd").isNull()
    return ticks.groupBy("producer", "trend_hour").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if(empty).alias("empty_ticks")
    )


def last_seen(messages: DataFrame) -> DataFrame:
    """Per producer: all its messages, newest usable tick time and newest arrival."""
    bronze = flatten(messages, keep=("key", "timestamp"))
    ts = F.col("extraction_timestamp")
    return (
        bronze.select(
            F.col("key").cast("string").alias("producer"),
            F.when(usable_epoch(ts), epoch_to_ntz(ts)).alias("tick_at"),
            "timestamp",
        )
        .groupBy("producer")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.max("tick_at").alias("last_tick"),
            F.max("timestamp").alias("last_arrival"),
        )
    )


def hourly_trends(ticks: DataFrame) -> DataFrame:
    """Gold split by producer: exact cent means per asset and tick count."""
    return cent_means(
        ticks,
        ["producer", "trend_hour"],
        {f"avg_{a}_price": F.col(f"{a}_usd") for a in ASSETS},
        {"ticks": F.count(F.lit(1))},
    )


def price_spread(trends: DataFrame) -> DataFrame:
    """Per hour: keyed producers heard and, per asset, the max - min of their finite means."""
    keyed = trends.where(F.col("producer").isNotNull())
    aggs = [F.count(F.lit(1)).alias("producers")]
    for a in ASSETS:
        m = F.col(f"avg_{a}_price")
        fin = F.when(is_finite(m), m)
        aggs += [
            F.max(fin).alias(f"{a}__hi"),
            F.min(fin).alias(f"{a}__lo"),
            F.count(fin).alias(f"{a}__n"),
        ]
    grouped = keyed.groupBy("trend_hour").agg(*aggs)
    return grouped.select(
        "trend_hour",
        "producers",
        *[
            F.when(F.col(f"{a}__n") >= 2, F.col(f"{a}__hi") - F.col(f"{a}__lo")).alias(
                f"{a}_spread"
            )
            for a in ASSETS
        ],
    )


def outage_spans(heartbeats: DataFrame) -> DataFrame:
    """Runs of silent whole hours between two hours with ticks, per keyed producer.

    The window is partitioned by producer over its distinct hours, so each task holds at
    most one producer's hour list, which grows with time covered, not with volume.
    """
    hours = heartbeats.where(F.col("producer").isNotNull() & (F.col("ticks") > 0)).select(
        "producer", "trend_hour"
    )
    w = Window.partitionBy("producer").orderBy("trend_hour")
    with_prev = hours.withColumn("prev", F.lag("trend_hour").over(w))
    gap_start = ntz_plus_hours(F.col("prev"), 1)
    return with_prev.where(F.col("prev").isNotNull() & (F.col("trend_hour") > gap_start)).select(
        "producer",
        gap_start.alias("gap_start"),
        F.col("trend_hour").alias("gap_end"),
        ntz_hours_between(gap_start, F.col("trend_hour")).alias("missing_hours"),
    )
