"""Reports over the topic and the responses, against brute force over collected rows."""

from __future__ import annotations

import json

import pandas as pd
from quotelake.functions.timefn import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from quotelake.plans import reports
from quotelake.sources.tables import load
from tests.support import data_dir, same_rows


def _usable(d) -> bool:
    return d is not None and d["ingested_at"] is not None and MIN_EPOCH_SECONDS <= d["ingested_at"] <= MAX_EPOCH_SECONDS


def test_outage_spans_brute_force(spark):
    beats = reports.producer_hourly_heartbeats(spark, data_dir("sf0.01")).toPandas()
    want = []
    for producer, g in beats[beats["producer"].notna()].groupby("producer"):
        hours = sorted(g["trend_hour"])
        for a, b in zip(hours, hours[1:]):
            gap = int((b - a) / pd.Timedelta(hours=1))
            if gap > 1:
                want.append((producer, (a + pd.Timedelta(hours=1)).to_pydatetime(), b.to_pydatetime(), gap - 1))
    ok, msg = same_rows(reports.producer_outage_spans(spark, data_dir("sf0.01")).collect(), want)
    assert ok, msg


def test_deduplicated_gold_equals_gold_of_distinct_bodies(spark):
    from quotelake.plans import pipelines

    tables = data_dir("odd")
    fm = load(spark, tables, "feed_messages")
    want = pipelines.messages_to_gold(fm.dropDuplicates(["key", "value"])).collect()
    ok, msg = same_rows(reports.deduplicated_gold_trends(spark, tables).collect(), want)
    assert ok, msg


def test_triage_splits_every_message_once(spark, tmp_path):
    from pyspark.sql import functions as F

    from quotelake.plans import pipelines

    tables = data_dir("odd")
    fm = load(spark, tables, "feed_messages")
    q, b = str(tmp_path / "quarantine"), str(tmp_path / "bronze")
    pipelines.triage(fm, q, b)
    bad, good = spark.read.parquet(q), spark.read.parquet(b)
    assert bad.count() + good.count() == fm.count()
    assert good.where(F.col("extraction_timestamp").isNull()).count() == 0
