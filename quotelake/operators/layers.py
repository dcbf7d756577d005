"""Silver and Gold: the cleaned tick series and its hourly (or daily) roll-up."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.money import cent_means, round_cents
from quotelake.functions.timefn import (
    MAX_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS,
    epoch_date,
    epoch_hour,
    floor_epoch,
    ntz_to_epoch,
    usable_epoch,
)
from quotelake.spec import ASSETS


# Silver in SQL, as a stored view needs it: the Bronze rows with a usable time, and their columns.
SILVER_ROWS = f"extraction_timestamp BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"
SILVER_COLUMNS = (
    "timestampadd(SECOND, extraction_timestamp, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS extracted_at",
    *[f"round({a}_price * 100, 0) / 100 AS {a}_usd" for a in ASSETS],
)


def utc_seconds(wall_clock: str) -> int:
    """Epoch seconds of a UTC wall-clock time such as ``2024-03-01 00:00:00``."""
    return int(datetime.fromisoformat(wall_clock).replace(tzinfo=timezone.utc).timestamp())


def silver(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean Bronze into Silver.

    Drops rows without a usable time (null, or outside years 1 to 9999 as epoch seconds),
    turns the epoch into UTC wall-clock time without zone and rounds each price to cents.
    The filter is a plain predicate on a Bronze column, so it reaches the Parquet scan.
    ``keep`` names further columns carried along in front.
    """
    return bronze.where(SILVER_ROWS).selectExpr(*keep, *SILVER_COLUMNS)


def bronze_between(bronze: DataFrame, start: str, end: str) -> DataFrame:
    """Bronze rows whose time lies in [start, end) (UTC wall clock).

    The range is stated on the raw epoch column, so Parquet row groups and files outside
    it are skipped at the scan; the Silver of the result equals the Silver rows of the
    period.
    """
    lo, hi = utc_seconds(start), utc_seconds(end)
    ts = F.col("extraction_timestamp")
    return bronze.where((ts >= F.lit(lo)) & (ts < F.lit(hi)))


def latest_hour_bronze(bronze: DataFrame) -> DataFrame:
    """The Bronze rows of the newest UTC hour that has a usable time.

    The newest time is a maximum over one column; the hour's rows are then selected by a
    range on the raw epoch column, which reaches the Parquet scan, so the newest Gold row
    is built without aggregating the rest of the lake. Empty when no time is usable.
    """
    ts = F.col("extraction_timestamp")
    newest = bronze.where(usable_epoch(ts)).agg(F.max(ts).alias("s")).first()["s"]
    if newest is None:
        return bronze.limit(0)
    start = newest - newest % 3600
    return bronze.where((ts >= F.lit(start)) & (ts < F.lit(start + 3600)))


def silver_decimal(bronze: DataFrame) -> DataFrame:
    """Silver with prices as ``decimal(18,2)``; NaN and infinities become null."""
    s = silver(bronze)
    return s.select(
        "extracted_at",
        *[
            F.when(~F.isnan(F.col(f"{a}_usd")) & (F.abs(F.col(f"{a}_usd")) < F.lit(1e16)),
                   F.col(f"{a}_usd").cast("decimal(18,2)")).alias(f"{a}_usd")
            for a in ASSETS
        ],
    )


def silver_long(silver_df: DataFrame) -> DataFrame:
    """Silver in long form: one row per tick and asset with a non-null price."""
    stacked = silver_df.select(
        "extracted_at",
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("asset"), F.col(f"{a}_usd").alias("price_usd"))
                      for a in ASSETS])
        ).alias("t"),
    )
    return stacked.select("extracted_at", "t.asset", "t.price_usd").where(
        F.col("price_usd").isNotNull()
    )


def _bucketed(silver_df: DataFrame, width: int, name: str) -> DataFrame:
    seconds = ntz_to_epoch(F.col("extracted_at"))
    bucket = epoch_hour(seconds) if width == 3600 else epoch_date(floor_epoch(seconds, width))
    return silver_df.withColumn(name, bucket)


def rollup(silver_df: DataFrame, width: int = 3600) -> DataFrame:
    """Per time bucket: exact cent mean of each asset and the count of ticks.

    ``width`` 3600 gives the hourly Gold mart (``trend_hour``), 86400 the daily roll-up
    (``trend_day``). One shuffle, on the bucket, after map-side partial aggregation.
    """
    name = "trend_hour" if width == 3600 else "trend_day"
    return cent_means(
        _bucketed(silver_df, width, name),
        [name],
        {f"avg_{a}_price": F.col(f"{a}_usd") for a in ASSETS},
        {"total_heartbeat_ticks_received": F.count(F.lit(1))},
    )


def gold(silver_df: DataFrame) -> DataFrame:
    """The hourly Gold mart."""
    return rollup(silver_df, 3600)


def gold_float(silver_df: DataFrame) -> DataFrame:
    """Gold with a floating-point mean rounded to cents, summed in any order."""
    hourly = _bucketed(silver_df, 3600, "trend_hour")
    return hourly.groupBy("trend_hour").agg(
        *[round_cents(F.avg(f"{a}_usd")).alias(f"avg_{a}_price") for a in ASSETS],
        F.count(F.lit(1)).alias("total_heartbeat_ticks_received"),
    )
