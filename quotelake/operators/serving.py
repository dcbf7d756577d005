"""Reads the dashboard and audit tools make of the Gold mart and the Silver view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.money import usd_label
from quotelake.spec import ASSETS, GOLD_COLUMNS


def history(gold: DataFrame, newest_first: bool = True) -> DataFrame:
    """Every Gold row, ordered by hour. Gold holds one row per hour, so the sort is small."""
    order = F.col("trend_hour").desc() if newest_first else F.col("trend_hour").asc()
    return gold.select(*GOLD_COLUMNS).orderBy(order)


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, as an audit sample; the limit stops the scan early."""
    return df.limit(n)


def latest(gold: DataFrame) -> DataFrame:
    """The Gold row of the greatest hour: a top-1, not a full sort."""
    return gold.orderBy(F.col("trend_hour").desc()).limit(1)


def labels(gold: DataFrame) -> DataFrame:
    """Dollar labels of each asset's mean for every Gold hour."""
    return gold.select(
        "trend_hour",
        *[usd_label(F.col(f"avg_{a}_price")).alias(f"{a}_label") for a in ASSETS],
    )


def scorecard(gold: DataFrame) -> DataFrame:
    """Newest hour with labelled means and its tick count; no row when Gold is empty."""
    return latest(gold).select(
        "trend_hour",
        *[usd_label(F.col(f"avg_{a}_price")).alias(f"{a}_label") for a in ASSETS],
        F.col("total_heartbeat_ticks_received").cast("long").alias("ticks"),
    )


def price_series(gold: DataFrame) -> DataFrame:
    """Gold in long form: one row per hour and asset, nulls and NaN kept."""
    return gold.unpivot(
        "trend_hour",
        [F.col(f"avg_{a}_price").alias(a) for a in ASSETS],
        "asset",
        "avg_price",
    ).select("asset", "trend_hour", "avg_price")


def has_data(df: DataFrame) -> DataFrame:
    """Exactly one row telling whether ``df`` (Gold, or the Silver it is built from) has
    any row; the limit stops the scan at the first row found."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_data"))
