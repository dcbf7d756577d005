"""Streaming ingest of the quote topic into the Bronze lake.

The decode is the same narrow transformation as in batch (:func:`flatten`), so a micro-
batch costs one pass over its messages and no shuffle. The file sink appends Parquet
files and records each micro-batch in its commit log; together with the offsets in the
checkpoint this writes every message exactly once, across failures and restarts.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.timefn import epoch_date
from quotelake.operators.envelopes import classify, flatten, quarantined, valid_bronze
from quotelake.sources.daily import DailyLake

# The ingest's production cadence: one micro-batch every 10 seconds.
INGEST_TRIGGER = {"processingTime": "10 seconds"}
# Drain what is available now, then stop: backfills, catch-up runs and tests.
DRAIN = {"availableNow": True}


def append_parquet(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                   name: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Start an append-only Parquet file sink with its own checkpoint."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or INGEST_TRIGGER))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_ingest(messages: DataFrame, bronze_path: str, checkpoint: str,
                 trigger: dict | None = None, partition_by_date: bool = False) -> StreamingQuery:
    """Decode a stream of topic messages into Bronze rows appended to ``bronze_path``.

    With ``partition_by_date`` the lake gets one folder per ``ingest_date`` (the UTC date
    of the ingestion time; null for rows without a usable time), so date filters prune.
    """
    bronze = flatten(messages)
    if not partition_by_date:
        return append_parquet(bronze, bronze_path, checkpoint, trigger, "bronze_ingest")
    dated = bronze.withColumn("ingest_date", epoch_date(F.col("extraction_timestamp")))
    return append_parquet(dated, bronze_path, checkpoint, trigger, "bronze_ingest", ["ingest_date"])


def start_daily_ingest(messages: DataFrame, lake: DailyLake, source: str, checkpoint: str, trigger: dict | None = None,
                       volumes: bool = True) -> StreamingQuery:
    """Decode a stream of topic messages and append each micro-batch to ``lake`` as one load of ``source``.

    A micro-batch that is repeated after a failure has the number of its first attempt, so the lake takes it once. ``source``
    belongs to this ``checkpoint``: a query with a new checkpoint needs a new name.
    """
    def land(rows: DataFrame, number: int) -> None:
        lake.append(rows, source, number)

    writer = flatten(messages, volumes=volumes).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or INGEST_TRIGGER)).queryName(f"daily_ingest_{source}").start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a draining query to finish, re-raising its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_after(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset (``partition``, ``start_offset``).

    ``starts`` holds one row per topic partition, so it is broadcast; the join is a
    stream-static join and keeps the stream narrow.
    """
    joined = messages.join(F.broadcast(starts), "partition")
    return joined.where(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def utc_micros(wall_clock: str) -> int:
    """Microseconds since 1970 of a UTC wall-clock time such as ``2024-03-20 00:00:00``."""
    t = datetime.fromisoformat(wall_clock).replace(tzinfo=timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def start_offsets_at(messages: DataFrame, start: str) -> DataFrame:
    """Per partition, the first offset whose broker time is at or after ``start`` (UTC).

    Partitions with no such message get no row, so they contribute nothing. On a live
    topic the Kafka source option ``startingTimestamp`` does the same lookup.
    """
    at = F.timestamp_micros(F.lit(utc_micros(start)))
    return (
        messages.where(F.col("timestamp") >= at)
        .groupBy("partition")
        .agg(F.min("offset").alias("start_offset"))
    )


def start_quarantine(messages: DataFrame, quarantine_path: str, bronze_path: str,
                     checkpoint_root: str,
                     trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Validate a message stream: bad messages (with a reason) to a quarantine table,
    valid ones to Bronze. Two file sinks, each with its own checkpoint, so both outputs
    are exactly-once and either can restart on its own."""
    classified = classify(messages)
    q = append_parquet(quarantined(classified), quarantine_path, f"{checkpoint_root}/quarantine", trigger,
                       "quarantine")
    b = append_parquet(valid_bronze(classified), bronze_path, f"{checkpoint_root}/bronze", trigger,
                       "valid_bronze")
    return q, b
