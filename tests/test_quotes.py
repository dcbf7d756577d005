"""Quotes of any asset, rescued messages, swing alerts and wrong clocks, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from quotelake.operators.envelopes import classify
from quotelake.plans import pipelines
from quotelake.sources import topic
from quotelake.spec import TOPIC_SCHEMA
from quotelake.streaming import ingest, stateful

# All quotes here, broken ones too, are made up for the tests.
ARRIVED = dt.datetime(2024, 3, 5, 12, 30, tzinfo=dt.timezone.utc)
T0 = int(ARRIVED.timestamp())


def _messages(spark, texts, first=0):
    rows = [(None, t if t is None else t.encode(), "q", 0, first + i, ARRIVED, 0) for i, t in enumerate(texts)]
    values = {f: i for i, f in enumerate(("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"))}
    return spark.createDataFrame([tuple(r[values[f.name]] for f in TOPIC_SCHEMA) for r in rows], TOPIC_SCHEMA)


def _quote(at, **prices):
    return json.dumps({"ingested_at": at, "metrics": {a: {"usd": p} for a, p in prices.items()}})


def test_untimed_messages_are_published_once_with_their_arrival_time(spark, tmp_path):
    bad = ['{"ingested_at": "x", "metrics": {"bitcoin": {"usd": NaN}}, "note": "é}"} \n', "{ }", ' {"a": 1 }', _quote(10**15, new=1)]
    messages, path = _messages(spark, [*bad, _quote(T0, bitcoin=1), "{", None, "[1]"]), str(tmp_path / "again")
    for _ in range(2):
        pipelines.republish_untimed(messages, path)
    found = {r["from_offset"]: r["value"].decode() for r in spark.read.parquet(path).collect()}
    assert len(found) == spark.read.parquet(path).count() == len(bad)
    for i, text in enumerate(bad):
        assert repr(sorted(json.loads(found[i]).items())) == repr(sorted((json.loads(text) | {"ingested_at": T0}).items()))
    assert classify(topic.read_archive(spark, path)).where("reason IS NOT NULL").count() == 0


def test_a_swing_is_reported_once_in_any_order(spark, tmp_path):
    deliveries = [
        [_quote(T0, bitcoin=100.0, solana=10), _quote(T0, bitcoin=102.0)],  # exactly two percent is no swing
        [_quote(T0 + 3600, bitcoin=103.0, solana=-5), _quote(T0 + 60, bitcoin=102.1)],
        [_quote(T0 - 60, bitcoin=50.0), _quote(T0, solana=9.0), _quote(T0, bitcoin=102.0), None],
    ]
    alerts, seen = defaultdict(int), []
    for i, texts in enumerate(deliveries):
        _messages(spark, texts, 10 * i).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        stream = topic.read_archive(spark, str(tmp_path / "topic"), stream=True)
        ingest.run_to_end(stateful.start_swing_alerts(stream, str(tmp_path / "out"), str(tmp_path / "chk"), trigger=ingest.DRAIN))
        seen.append({(r["asset"], r["trend_hour"].hour) for r in stateful.read_swing_alerts(spark, str(tmp_path / "out")).collect()})
    assert seen == [set(), {("bitcoin", 12)}, {("bitcoin", 12), ("solana", 12)}]
    for r in spark.read.parquet(str(tmp_path / "out")).collect():
        alerts[r["asset"]] += 1
    assert alerts == {"bitcoin": 1, "solana": 1}


def test_a_stamp_far_ahead_closes_no_hour(spark, tmp_path):
    far = 250_000_000_000
    for texts in ([_quote(T0, bitcoin=1), _quote(far, bitcoin=1)], [_quote(T0 + 60, bitcoin=3)], [_quote(T0 + 3500, bitcoin=5)]):
        _messages(spark, texts).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        stream = topic.read_archive(spark, str(tmp_path / "topic"), stream=True)
        ingest.run_to_end(stateful.start_watermarked_trends(
            stream, str(tmp_path / "out"), str(tmp_path / "chk"), lateness="0 seconds", trigger=ingest.DRAIN))
    found = [(r["avg_bitcoin_price"], r["total_heartbeat_ticks_received"]) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert found == [(2.0, 2)]
