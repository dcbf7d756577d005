"""Reports kept current from the topic stream, with their state in the checkpoint.

* Hourly trends and producer heartbeats are streaming aggregations in update mode: the
  state store holds the mergeable partial aggregates of every group, each micro-batch
  emits the groups it changed, and ``foreachBatch`` upserts them into the output table.
  No message is dropped for lateness; an old hour is simply updated again.
* An upsert appends the changed rows; readers take the newest row of each key. A batch that
  is replayed after a failure appends the same rows again, so the sink is idempotent.
* Resend removal keeps the first copy of each distinct message in the state store and
  revises it when an earlier copy arrives later.
* The watermarked variant bounds lateness instead: each hour is emitted once, when the
  watermark passes its end, and later messages for it are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotelake.functions.money import cent_mean, cent_mean_parts, is_finite, round_cents
from quotelake.functions.timefn import epoch_hour, ntz_to_epoch, usable_epoch
from quotelake.operators.envelopes import flatten
from quotelake.operators.layers import silver
from quotelake.operators.producers import producer_ticks
from quotelake.sources import lake
from quotelake.spec import ASSETS, GOLD_SCHEMA, TOPIC_SCHEMA
from quotelake.streaming.ingest import INGEST_TRIGGER, append_parquet


HEARTBEATS = (
    StructType().add("producer", "string").add("trend_hour", "timestamp_ntz").add("ticks", "long").add("empty_ticks", "long")
)
ALERTS = StructType().add("asset", "string").add("trend_hour", "timestamp_ntz")
MESSAGES = StructType([TOPIC_SCHEMA[c] for c in ("key", "value", "partition", "offset", "timestamp")])


def read_hourly_trends(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`start_hourly_trends` keeps."""
    return lake.read_latest(spark, path, ["trend_hour"], GOLD_SCHEMA)


def read_producer_heartbeats(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`start_producer_heartbeats` keeps."""
    return lake.read_latest(spark, path, ["producer", "trend_hour"], HEARTBEATS)


def read_dedup(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`start_dedup` keeps."""
    return lake.read_latest(spark, path, ["key", "value"], MESSAGES)


def _start_upserting(agg: DataFrame, finish, path: str, checkpoint: str,
                     trigger: dict | None, name: str) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        lake.append_changes(batch.sparkSession, finish(batch), path)

    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or INGEST_TRIGGER))
        .queryName(name)
        .start()
    )


def _price_parts() -> list:
    return [p for a in ASSETS for p in cent_mean_parts(F.col(f"{a}_usd"), f"avg_{a}_price")]


def _finish_trends(batch: DataFrame) -> DataFrame:
    return batch.select(
        "trend_hour",
        *[cent_mean(f"avg_{a}_price").alias(f"avg_{a}_price") for a in ASSETS],
        "total_heartbeat_ticks_received",
    )


def start_hourly_trends(messages: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly Gold trends of a message stream in the table at ``path``."""
    hour = epoch_hour(ntz_to_epoch(F.col("extracted_at")))
    ticks = silver(flatten(messages)).withColumn("trend_hour", hour)
    agg = ticks.groupBy("trend_hour").agg(
        *_price_parts(), F.count(F.lit(1)).alias("total_heartbeat_ticks_received")
    )
    return _start_upserting(agg, _finish_trends, path, checkpoint, trigger, "hourly_trends")


def start_producer_heartbeats(messages: DataFrame, path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep per producer and hour tick counts of a message stream in the table at ``path``."""
    ticks = producer_ticks(messages)
    empty = F.col("bitcoin_usd").isNull()
    for a in ASSETS[1:]:
        empty = empty & F.col(f"{a}_usd").isNull()
    agg = ticks.groupBy("producer", "trend_hour").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if(empty).alias("empty_ticks")
    )
    return _start_upserting(agg, lambda b: b, path, checkpoint, trigger, "producer_heartbeats")


def read_swing_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that :func:`start_swing_alerts` has raised."""
    return lake.read_latest(spark, path, ["asset", "trend_hour"], ALERTS)


def start_swing_alerts(messages: DataFrame, path: str, checkpoint: str, swing: float = 0.02,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append an alert to the table at ``path`` once an asset's price has swung by more than ``swing`` in an hour.

    The state holds each hour's least and greatest price, so late messages count and resends do not.
    Alerts that the table already has are not raised again, also when a batch is replayed.
    """
    bronze = flatten(messages).where(usable_epoch(F.col("extraction_timestamp")))
    prices = F.explode(F.array(*[F.struct(F.lit(a).alias("asset"), F.col(f"{a}_price").alias("price")) for a in ASSETS]))
    quotes = bronze.select(epoch_hour(F.col("extraction_timestamp")).alias("trend_hour"), prices.alias("quote"))
    price = F.col("quote.price")
    ranges = quotes.where(is_finite(price) & (price > 0)).groupBy("quote.asset", "trend_hour").agg(
        F.min(price).alias("low"), F.max(price).alias("high")
    )

    def unraised(batch: DataFrame) -> DataFrame:
        swung = batch.where(F.col("high") > F.col("low") * (1 + swing)).select("asset", "trend_hour")
        try:
            raised = read_swing_alerts(batch.sparkSession, path)
        except FileNotFoundError:
            return swung
        return swung.join(raised, ["asset", "trend_hour"], "left_anti")

    return _start_upserting(ranges, unraised, path, checkpoint, trigger, "swing_alerts")


def first_copies(messages: DataFrame) -> DataFrame:
    """Each distinct (key, value) message once, with the place of its first copy at the broker.

    Null keys are equal and null values are left out. The first copy has the least timestamp, then
    partition, then offset. On a stream the state grows with the distinct messages, bodies included;
    long-running queries should use the RocksDB state store provider, which keeps it on disk.
    """
    place = F.min(F.struct("timestamp", "partition", "offset")).alias("at")
    first = messages.where(F.col("value").isNotNull()).groupBy("key", "value").agg(place)
    return first.select("key", "value", "at.partition", "at.offset", "at.timestamp")


def start_dedup(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the first copy of every distinct message in the table at ``path``, in any order of delivery."""
    return _start_upserting(first_copies(messages), lambda b: b, path, checkpoint, trigger, "dedup_messages")


def start_watermarked_trends(messages: DataFrame, path: str, checkpoint: str, lateness: str = "2 hours",
                             trigger: dict | None = None, ahead_seconds: int = 3600) -> StreamingQuery:
    """Hourly trends emitted once per hour when the watermark closes it.

    Event time is the tick's ingestion stamp; messages later than ``lateness`` behind
    the newest stamp seen are dropped, which bounds the state to the open hours. A stamp more than
    ``ahead_seconds`` past its message's broker time comes from a wrong clock and would close hours that
    still run, so such ticks are left out; the query's progress counts them as ``stamped_ahead``.
    """
    ts = F.col("extraction_timestamp")
    ahead = ts > F.unix_seconds("timestamp") + ahead_seconds
    timed = flatten(messages, keep=("timestamp",)).where(usable_epoch(ts))
    ticks = timed.observe("watermarked_trends", F.count_if(ahead).alias("stamped_ahead")).where(~ahead).select(
        F.timestamp_seconds(ts).alias("tick_time"),
        *[round_cents(F.col(f"{a}_price")).alias(f"{a}_usd") for a in ASSETS],
    )
    agg = (
        ticks.withWatermark("tick_time", lateness)
        .groupBy(F.window("tick_time", "1 hour"))
        .agg(*_price_parts(), F.count(F.lit(1)).alias("total_heartbeat_ticks_received"))
    )
    out = agg.select(
        epoch_hour(F.unix_seconds(F.col("window.start"))).alias("trend_hour"),
        *[cent_mean(f"avg_{a}_price").alias(f"avg_{a}_price") for a in ASSETS],
        "total_heartbeat_ticks_received",
    )
    return append_parquet(out, path, checkpoint, trigger, "watermarked_trends")
