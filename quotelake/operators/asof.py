"""What was known, or in force, at a given time: Gold by day of arrival, and purchases at their market price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.money import cent_mean, cent_mean_parts, is_finite, merge_cent_parts
from quotelake.functions.timefn import epoch_date, epoch_hour, ntz_to_epoch
from quotelake.operators.envelopes import flatten
from quotelake.operators.layers import silver
from quotelake.spec import ASSETS, GOLD_COLUMNS


def known_by_day(messages: DataFrame) -> DataFrame:
    """Gold as it was known at the end of each UTC day: one row per ``trend_hour`` and ``known_on``.

    An hour has a row for every day on which ticks of it reached the topic, computed from all its ticks up to then. Gold as of a
    day is thus each hour's row with the greatest ``known_on`` up to that day. Ticks are reduced to partial sums per
    hour and day first, so the running sums go over a few rows an hour.
    """
    ticks = silver(flatten(messages, keep=("timestamp",)), keep=("timestamp",)).select(
        epoch_hour(ntz_to_epoch(F.col("extracted_at"))).alias("trend_hour"),
        epoch_date(F.unix_seconds("timestamp")).alias("known_on"),
        *[f"{a}_usd" for a in ASSETS],
    )
    names, total = {a: f"avg_{a}_price" for a in ASSETS}, "total_heartbeat_ticks_received"
    arrived = ticks.groupBy("trend_hour", "known_on").agg(
        *[p for a in ASSETS for p in cent_mean_parts(F.col(f"{a}_usd"), names[a])], F.count("*").alias(total)
    )
    so_far = Window.partitionBy("trend_hour").orderBy("known_on")
    known = arrived.select(
        "trend_hour", "known_on", *[p for a in ASSETS for p in merge_cent_parts(names[a], so_far)], F.sum(total).over(so_far).alias(total)
    )
    hour, *means, ticks_received = GOLD_COLUMNS
    return known.select(hour, "known_on", *[cent_mean(m).alias(m) for m in means], ticks_received)


def at_market_price(purchases: DataFrame, silver_df: DataFrame, at: str = "bought_at", usd: str = "usd") -> DataFrame:
    """``purchases`` with each asset's price in force at the time ``at`` and the amount that ``usd`` dollars buy.

    In force is the latest finite price above zero at or before the purchase, the greatest if several share its time; price and
    amount are null if there is none yet or the purchase has no time. Ticks have whole seconds, so prices are looked up per second:
    a day holds 86,400 of them at most, however many ticks or purchases share one.
    """
    prices = [f"{a}_price" for a in ASSETS]
    second, day = F.col("__second"), F.floor(F.col("__second") / 86400)
    bought = purchases.withColumn("__second", ntz_to_epoch(F.col(at)))
    quoted = silver_df.select(
        ntz_to_epoch(F.col("extracted_at")).alias("__second"), F.lit(False).alias("__asked"),
        *[F.when(is_finite(F.col(f"{a}_usd")) & (F.col(f"{a}_usd") > 0), F.col(f"{a}_usd")).alias(p) for a, p in zip(ASSETS, prices)],
    )
    asked = bought.where(second.isNotNull()).select("__second", F.lit(True), *[F.lit(None).cast("double") for _ in prices])
    seconds = quoted.union(asked).groupBy("__second").agg(F.max("__asked").alias("__asked"), *[F.max(p).alias(p) for p in prices])
    seconds = seconds.withColumn("__day", day)

    within = Window.partitionBy("__day").orderBy("__second")
    today = seconds.select("__second", "__day", "__asked", *[F.last(p, True).over(within).alias(p) for p in prices])
    closing = seconds.groupBy("__day").agg(*[F.max_by(p, F.when(F.col(p).isNotNull(), second)).alias(p) for p in prices])
    # One row per day, so this window stays small.
    earlier = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.select("__day", *[F.last(p, True).over(earlier).alias(f"__{p}") for p in prices])
    in_force = today.where("__asked").join(opening, "__day").select("__second", *[F.coalesce(p, f"__{p}").alias(p) for p in prices])
    return bought.join(in_force, "__second", "left").select(
        *purchases.columns, *[c for a, p in zip(ASSETS, prices) for c in (F.col(p), (F.col(usd) / F.col(p)).alias(f"{a}_amount"))]
    )
