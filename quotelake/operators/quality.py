"""Data-quality and feed-health reports over Silver, Gold and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.jsonfn import metrics_member_names
from quotelake.functions.money import is_finite
from quotelake.functions.timefn import epoch_hour, floor_epoch, hour_grid, instant_hour, ntz_to_epoch, seconds_since
from quotelake.operators.envelopes import decode_messages
from quotelake.operators.joins import broadcast_if_small, materialize
from quotelake.operators.scan import BLOCK_SECONDS
from quotelake.spec import ASSETS


def _with_hour(silver_df: DataFrame) -> DataFrame:
    return silver_df.withColumn("trend_hour", epoch_hour(ntz_to_epoch(F.col("extracted_at"))))


def null_price_rates(silver_df: DataFrame) -> DataFrame:
    """Per hour: ticks, ticks missing each asset's price (NaN is a price) and empty ticks."""
    missing = {a: F.col(f"{a}_usd").isNull() for a in ASSETS}
    empty = missing["bitcoin"] & missing["ethereum"] & missing["solana"]
    return _with_hour(silver_df).groupBy("trend_hour").agg(
        F.count(F.lit(1)).alias("ticks"),
        *[F.count_if(missing[a]).alias(f"{a}_missing") for a in ASSETS],
        F.count_if(empty).alias("empty_ticks"),
    )


def _in_period(silver_df: DataFrame, start: str, end: str) -> DataFrame:
    """Silver rows with start <= extracted_at < end (a plain range filter)."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return silver_df.where((F.col("extracted_at") >= lo) & (F.col("extracted_at") < hi))


def missing_hours(spark: SparkSession, silver_df: DataFrame, start: str, end: str) -> DataFrame:
    """Whole hours h, start <= h < end, in which no Silver row falls.

    The hours with ticks are first reduced to one row each (partial aggregation), then
    the hour grid of the period is anti-joined against them.
    """
    seen = _with_hour(_in_period(silver_df, start, end)).select("trend_hour").distinct()
    grid = hour_grid(spark, start, end)
    return grid.join(broadcast_if_small(seen), "trend_hour", "left_anti")


def dense_series(spark: SparkSession, gold: DataFrame, start: str, end: str) -> DataFrame:
    """Gold over a fixed period with every hour present; empty hours get 0 ticks."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    inside = gold.where((F.col("trend_hour") >= lo) & (F.col("trend_hour") < hi))
    grid = hour_grid(spark, start, end)
    joined = grid.join(broadcast_if_small(inside), "trend_hour", "left")
    return joined.select(
        "trend_hour",
        *[f"avg_{a}_price" for a in ASSETS],
        F.coalesce(F.col("total_heartbeat_ticks_received"), F.lit(0).cast("long")).alias(
            "total_heartbeat_ticks_received"
        ),
    )


def filled_series(spark: SparkSession, gold: DataFrame, start: str, end: str) -> DataFrame:
    """Gold over a period with every hour present and each missing mean carried forward.

    A mean that is null, NaN or infinite takes the asset's last finite one, however old and also from
    before ``start``. The carry runs inside blocks of 30 days; what enters a block comes from one
    row per earlier block, so no task holds the whole history.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    means = [f"avg_{a}_price" for a in ASSETS]
    finite = gold.where(F.col("trend_hour") < hi).select(
        "trend_hour", "total_heartbeat_ticks_received", *[F.when(is_finite(F.col(m)), F.col(m)).alias(m) for m in means]
    )
    hours = finite.join(hour_grid(spark, start, end), "trend_hour", "full")
    rows = materialize(hours.withColumn("__block", floor_epoch(ntz_to_epoch(F.col("trend_hour")), BLOCK_SECONDS)))
    ends = rows.groupBy("__block").agg(
        *[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("trend_hour"))).alias(f"__{m}") for m in means]
    )
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    entering = ends.select("__block", *[F.last(f"__{m}", True).over(earlier).alias(f"__{m}") for m in means])
    so_far = Window.partitionBy("__block").orderBy("trend_hour").rowsBetween(Window.unboundedPreceding, 0)
    # At most one row per 30 days of calendar time.
    filled = rows.join(F.broadcast(entering), "__block").select(
        "trend_hour",
        *[F.coalesce(F.last(m, True).over(so_far), F.col(f"__{m}")).alias(m) for m in means],
        F.coalesce("total_heartbeat_ticks_received", F.lit(0).cast("long")).alias("total_heartbeat_ticks_received"),
    )
    return filled.where(F.col("trend_hour") >= lo)


def price_spikes(silver_df: DataFrame, gold: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Ticks whose finite price is more than ``threshold`` (relative) from its hour's mean.

    Gold has one row per hour, so it is broadcast (after a size check) and the ticks are
    never shuffled: a hot hour costs no more than any other.
    """
    means = gold.select("trend_hour", *[f"avg_{a}_price" for a in ASSETS])
    joined = _with_hour(silver_df).join(broadcast_if_small(means), "trend_hour")
    long = joined.select(
        "extracted_at",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("asset"),
                        F.col(f"{a}_usd").alias("price_usd"),
                        F.col(f"avg_{a}_price").alias("hour_mean"),
                    )
                    for a in ASSETS
                ]
            )
        ).alias("t"),
    ).select("extracted_at", "t.asset", "t.price_usd", "t.hour_mean")
    p, m = F.col("price_usd"), F.col("hour_mean")
    return long.where(is_finite(p) & is_finite(m) & (F.abs(p - m) > F.lit(threshold) * F.abs(m)))


def unknown_members(messages: DataFrame) -> DataFrame:
    """Members of ``metrics`` outside the three assets, with message counts and first time."""
    named = metrics_member_names(messages.select("value", "timestamp"))
    names = named.select("timestamp", F.explode(F.array_distinct("names")).alias("member_name"))
    return (
        names.where(~F.col("member_name").isin(*ASSETS))
        .groupBy("member_name")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"))
    )


def duplicate_bodies(messages: DataFrame) -> DataFrame:
    """Message bodies carried by two or more messages, byte for byte.

    Most bodies occur once, so grouping all of them by their bytes would shuffle the
    whole topic. Instead the SHA-256 digests are counted first (32 bytes per message
    cross the network, combined map-side, so a hot body costs one row per task); only
    messages whose digest occurs twice or more are then grouped by their exact bytes.
    Every repeated body has a repeated digest, and the exact second grouping keeps the
    result byte-exact.
    """
    bodies = messages.where(F.col("value").isNotNull()).select(
        "value", "timestamp", F.sha2(F.col("value"), 256).alias("digest")
    )
    repeated = bodies.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    candidates = bodies.join(broadcast_if_small(repeated.select("digest")), "digest", "left_semi")
    return (
        candidates.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("copies") >= 2)
    )


def late_messages(messages: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Messages that reached the topic more than ``max_lag_seconds`` after being stamped."""
    decoded = decode_messages(messages)
    lag = seconds_since(F.col("d.ingested_at"), F.col("timestamp"))
    return decoded.select(
        "topic", "partition", "offset", "key",
        F.col("d.ingested_at").alias("ingested_at"),
        "timestamp",
        lag.alias("lag_seconds"),
    ).where(F.col("ingested_at").isNotNull() & (F.col("lag_seconds") > max_lag_seconds))


def message_sizes(messages: DataFrame) -> DataFrame:
    """Per broker hour: messages, tombstones, total and largest body size in bytes."""
    size = F.octet_length(F.col("value"))
    return (
        messages.withColumn("arrival_hour", instant_hour(F.col("timestamp")))
        .groupBy("arrival_hour")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("value").isNull()).alias("tombstones"),
            F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("total_bytes"),
            F.max(size).cast("long").alias("max_bytes"),
        )
    )


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset and time range, tombstones, keyless."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.count_if(F.col("key").isNull()).alias("keyless"),
    )


