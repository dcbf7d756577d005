"""Batch jobs over a folder of tables, one function per report.

Each function takes the Spark session and the folder holding the input tables
(``<folder>/<name>.parquet``) and returns the report as a lazy DataFrame; nothing is
collected. Jobs that write (the Gold table, a published topic, the quarantine triage) write
under the session's work folder (see :mod:`quotelake.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import session
from quotelake.operators import asof, envelopes, forecast, layers, producers, quality, responses, serving, stats
from quotelake.plans import pipelines, warehouse
from quotelake.sources import lake, topic
from quotelake.sources.tables import load, table_path

QUARANTINE_SCHEMA = "topic string, partition int, offset long, reason string, value binary"

# Default report periods: the first four weeks of the quote feed (UTC wall clock).
PERIOD_START = "2024-03-01 00:00:00"
PERIOD_END = "2024-03-28 00:00:00"


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "bronze_ticks")


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return layers.silver(_bronze(spark, folder))


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return layers.gold(_silver(spark, folder))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "feed_messages")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "api_responses")


# -- Bronze, Silver, Gold ----------------------------------------------------------------


def flatten_messages(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.flatten(_messages(spark, folder))


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.decode_envelopes(_messages(spark, folder))


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Silver, published as view ``silver``, which lists the Bronze files anew each time it is read."""
    return warehouse.publish_silver_view(spark, table_path(folder, "bronze_ticks"))


def silver_decimal(spark: SparkSession, folder: str) -> DataFrame:
    return layers.silver_decimal(_bronze(spark, folder))


def silver_long_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return layers.silver_long(_silver(spark, folder))


def gold_hourly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Gold, saved as the warehouse's Gold table (a new version replacing the previous one)."""
    root = session.warehouse_path(spark, "gold")
    warehouse.save_gold(spark, _gold(spark, folder), root)
    return warehouse.read_gold(spark, root)


def gold_hourly_trends_float(spark: SparkSession, folder: str) -> DataFrame:
    return layers.gold_float(_silver(spark, folder))


def daily_market_trends(spark: SparkSession, folder: str) -> DataFrame:
    return layers.rollup(_silver(spark, folder), 86400)


def messages_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.messages_to_gold(_messages(spark, folder))


def gold_known_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Gold as known at the end of each day, so that backtests use no tick that arrived later."""
    return asof.known_by_day(_messages(spark, folder))


def responses_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.responses_to_gold(_responses(spark, folder))


def deduplicated_gold_trends(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.deduplicated_gold(_messages(spark, folder))


def late_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.load_revisions(_bronze(spark, folder), load(spark, folder, "bronze_arrivals"))


def bronze_partitioned_write(spark: SparkSession, folder: str, date: str = "2024-03-12") -> DataFrame:
    path = session.work_folder(spark, "bronze_by_date")
    lake.write_bronze_partitioned(_bronze(spark, folder), path)
    return lake.read_bronze_date(spark, path, date)


# -- Serving ----------------------------------------------------------------------------


def gold_history_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    return serving.history(_gold(spark, folder), newest_first=True)


def gold_history_oldest_first(spark: SparkSession, folder: str) -> DataFrame:
    return serving.history(_gold(spark, folder), newest_first=False)


def latest_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard of the newest Gold hour, built from that hour's Bronze rows only."""
    newest = layers.latest_hour_bronze(_bronze(spark, folder))
    return serving.scorecard(layers.gold(layers.silver(newest)))


def gold_usd_labels(spark: SparkSession, folder: str) -> DataFrame:
    return serving.labels(_gold(spark, folder))


def asset_price_series(spark: SparkSession, folder: str) -> DataFrame:
    return serving.price_series(_gold(spark, folder))


def silver_preview(spark: SparkSession, folder: str) -> DataFrame:
    return serving.preview(_silver(spark, folder), 3)


def gold_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any five Gold rows. Dashboards pass the stored Gold table to ``serving.preview`` instead."""
    return serving.preview(_gold(spark, folder), 5)


def mart_has_data(spark: SparkSession, folder: str) -> DataFrame:
    """Whether Gold has a row. Gold has one exactly when Silver does, so the check reads
    Silver up to its first row instead of aggregating the whole lake."""
    return serving.has_data(_silver(spark, folder))


# -- Quality and analytics over Silver and Gold --------------------------------------------


def hourly_null_price_rates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_price_rates(_silver(spark, folder))


def _period_silver(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    return layers.silver(layers.bronze_between(_bronze(spark, folder), start, end))


def missing_hours(spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    return quality.missing_hours(spark, _period_silver(spark, folder, start, end), start, end)


def dense_hourly_series(spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    return quality.dense_series(spark, layers.gold(_period_silver(spark, folder, start, end)), start, end)


def gold_hourly_gaps_filled(
    spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Every hour of a period, with missing means carried forward, for charts that must not break."""
    return quality.filled_series(spark, _gold(spark, folder), start, end)


def price_spike_ticks(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    silver_df = _silver(spark, folder)
    return quality.price_spikes(silver_df, layers.gold(silver_df), threshold)


def hourly_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ohlc(_silver(spark, folder))


def gold_rolling_24h(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rolling_24h(_silver(spark, folder))


def gold_hourly_change(spark: SparkSession, folder: str) -> DataFrame:
    return stats.hourly_change(_gold(spark, folder))


def gold_ema(spark: SparkSession, folder: str, alpha: float = 2 / 25) -> DataFrame:
    return stats.ema(_gold(spark, folder), alpha)


def asset_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation(_gold(spark, folder))


def asset_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return stats.trend_fit(_gold(spark, folder))


def approx_daily_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.daily_quantiles(_silver(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the price forecast would have beaten repeating the last hour's mean, period by period."""
    return forecast.backtest(_gold(spark, folder))


def price_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset: held-out error of a lagged linear model and its next-hour forecast."""
    return forecast.forecast(_gold(spark, folder))


# -- The topic --------------------------------------------------------------------------


def hourly_volume_means(spark: SparkSession, folder: str) -> DataFrame:
    return stats.volume_means(_messages(spark, folder))


def approx_hourly_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.lag_quantiles(_messages(spark, folder))


def producer_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    return stats.clock_skew(_messages(spark, folder))


def approx_hourly_distinct_producers(spark: SparkSession, folder: str) -> DataFrame:
    return stats.distinct_producers(_messages(spark, folder))


def producer_hourly_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    return producers.hourly_heartbeats(producers.producer_ticks(_messages(spark, folder)))


def producer_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return producers.last_seen(_messages(spark, folder))


def producer_hourly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return producers.hourly_trends(producers.producer_ticks(_messages(spark, folder)))


def producer_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    return producers.price_spread(producer_hourly_trends(spark, folder))


def producer_outage_spans(spark: SparkSession, folder: str) -> DataFrame:
    return producers.outage_spans(producer_hourly_heartbeats(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages set aside with a reason; valid ones go on to a Bronze folder."""
    root = session.work_folder(spark, "triage")
    pipelines.triage(_messages(spark, folder), f"{root}/quarantine", f"{root}/bronze")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/quarantine")


def republish_untimed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages without a usable time, published again with their arrival time, by the original's place."""
    path = session.work_folder(spark, "republished")
    pipelines.republish_untimed(_messages(spark, folder), path)
    places = [F.col(c).alias(c.removeprefix("from_")) for c in pipelines.ORIGIN]
    return spark.read.parquet(path).select(*places, "ingested_at", "value")


def all_asset_hourly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means of every asset that the quotes carry, so that new ones start with a history."""
    return stats.all_asset_means(_messages(spark, folder))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_bodies(_messages(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_messages(_messages(spark, folder))


def message_size_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return quality.message_sizes(_messages(spark, folder))


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return quality.partition_offsets(_messages(spark, folder))


def unknown_asset_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_members(_messages(spark, folder))


# -- Quote-service responses -------------------------------------------------------------


def filter_json_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.json_responses(_responses(spark, folder)).select(
        "response_id", "poller_id", "polled_at", "http_status", "body"
    )


def publish_quote_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes of the accepted responses, published to a topic archive and read back.

    With Spark's Kafka connector available, :func:`quotelake.sources.topic.write_topic`
    publishes the same rows to a live topic (keyless, leader acknowledgement).
    """
    wrapped = responses.wrap(_responses(spark, folder))
    path = session.work_folder(spark, "published")
    topic.as_messages(wrapped, "market_quotes", ("response_id", "ingested_at")).write.parquet(path)
    return spark.read.schema("response_id long, ingested_at long, value binary").parquet(path)


def publish_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll with the messages that carry it, to find lost polls and slow publishing.

    Messages that belong to no poll are listed in warehouse table ``unclaimed_messages``, which each run replaces.
    """
    polls, messages = _responses(spark, folder), load(spark, folder, "traced_messages")
    lake.publish(spark, responses.unclaimed_messages(polls, messages), session.warehouse_path(spark, "unclaimed_messages"))
    return responses.delivery_audit(polls, messages)


def response_status_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return responses.status_hourly(_responses(spark, folder))


def poller_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    return responses.poller_health(_responses(spark, folder))
