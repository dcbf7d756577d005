"""The quote topic: a Kafka topic, or an archive of its messages landed as Parquet.

Both give DataFrames with the columns of :data:`quotelake.spec.TOPIC_SCHEMA`, so every
operator runs unchanged on the live topic (streaming), on an archive (batch or file
stream, for backfills and tests) and on a table export of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.spec import TOPIC_COLUMNS, TOPIC_SCHEMA


def kafka_source_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    starting_timestamp_ms: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    A first run starts at the latest offsets; later runs follow the checkpoint. With
    ``fail_on_data_loss`` off, offsets that expired from the broker are skipped instead of
    failing the query. ``starting_timestamp_ms`` starts each partition at its first offset
    whose broker time is at or after it (a backfill from a point in time), and
    ``max_offsets_per_trigger`` bounds the size of a micro-batch.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(starting_timestamp_ms)
        # A partition with nothing since then starts at its end instead of failing the query.
        opts["startingOffsetsByTimestampStrategy"] = "latest"
        opts.pop("startingOffsets")
    return opts


def kafka_sink_options(servers: str, topic: str, acks: str = "1") -> dict[str, str]:
    """Options of Spark's Kafka sink: one topic, leader acknowledgement of each write."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": acks}


def normalize(raw: DataFrame) -> DataFrame:
    """Kafka source rows in the topic layout (``timestampType`` becomes ``timestamp_type``)."""
    if "timestampType" in raw.columns:
        raw = raw.withColumnRenamed("timestampType", "timestamp_type")
    return raw.select(*TOPIC_COLUMNS)


def read_topic(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Stream the Kafka topic (needs Spark's Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka").options(**kafka_source_options(servers, topic, **options))
    return normalize(reader.load())


def write_topic(envelopes: DataFrame, servers: str, topic: str, acks: str = "1") -> None:
    """Publish a batch of envelopes (column ``value``) to Kafka without a message key."""
    envelopes.select("value").write.format("kafka").options(**kafka_sink_options(servers, topic, acks)).save()


def read_archive(
    spark: SparkSession, path: str, stream: bool = False, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a topic archive folder, as a batch or as a file stream in arrival order."""
    if not stream:
        return spark.read.schema(TOPIC_SCHEMA).parquet(path)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def as_messages(values: DataFrame, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyless messages of one topic from a DataFrame of encoded ``value`` bytes.

    ``keep`` names further columns carried along behind; readers of the topic do not see them.
    """
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        *keep,
    )
