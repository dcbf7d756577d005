"""Publishing quote-service responses to the quote topic as envelopes, continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.responses import wrap
from quotelake.sources.topic import as_messages, kafka_sink_options
from quotelake.streaming.ingest import INGEST_TRIGGER, append_parquet


def start_publish_kafka(responses: DataFrame, servers: str, topic: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Publish envelopes of a response stream to Kafka: keyless, leader-acknowledged.

    A restart after a failure can send the last micro-batch again, so readers may see resends.
    """
    return (
        wrap(responses).select("value")
        .writeStream.format("kafka")
        .options(**kafka_sink_options(servers, topic))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or INGEST_TRIGGER))
        .start()
    )


def start_publish_archive(responses: DataFrame, path: str, checkpoint: str,
                          trigger: dict | None = None, topic: str = "market_quotes") -> StreamingQuery:
    """Publish envelopes as keyless messages to a topic archive folder, exactly once.

    The response id and time stay beside each message, to trace it.
    """
    messages = as_messages(wrap(responses), topic, ("response_id", "ingested_at"))
    return append_parquet(messages, path, checkpoint, trigger, "publish_envelopes")
