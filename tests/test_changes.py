"""Stored tables with changes, live views, resend removal in any order, gap filling and the delivery audit."""

from __future__ import annotations

import datetime as dt

from quotelake.operators import quality, responses
from quotelake.plans import warehouse
from quotelake.sources import lake, topic
from quotelake.spec import BRONZE_SCHEMA, GOLD_SCHEMA, RESPONSE_SCHEMA, TOPIC_SCHEMA
from quotelake.streaming import ingest, publish, stateful

HOUR = dt.datetime(2024, 3, 1)
NAN = float("nan")


def _gold(spark, rows):
    return spark.createDataFrame([(HOUR + dt.timedelta(hours=h), *rest) for h, *rest in rows], GOLD_SCHEMA)


def test_changes_replace_only_their_keys_and_survive_a_broken_write(spark, tmp_path):
    root = str(tmp_path / "gold")
    warehouse.save_gold(spark, _gold(spark, [(0, 1.0, 1.0, 1.0, 1), (1, 2.0, 2.0, 2.0, 2)]), root)
    # A folder of changes without its commit marker, as an interrupted write leaves it.
    broken = _gold(spark, [(0, 9.0, 9.0, 9.0, 9)]).write
    broken.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/c=2")
    change = _gold(spark, [(1, 5.0, None, 5.0, 3), (2, 6.0, 6.0, 6.0, 1)])

    def ticks():
        return sorted(r["total_heartbeat_ticks_received"] for r in warehouse.read_gold(spark, root).collect())

    assert ticks() == [1, 2]
    for _ in range(2):  # repeating a change alters nothing
        lake.append_changes(spark, change, root)
        assert ticks() == [1, 1, 3]
    lake.fold_changes(spark, root, ["trend_hour"], GOLD_SCHEMA)
    assert ticks() == [1, 1, 3] and lake.versions(spark, root) == [1, 5]


def test_silver_view_sees_files_that_land_later(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    rows = spark.createDataFrame([(1709251200, 1.005, NAN, None), (None, 1.0, 1.0, 1.0)], BRONZE_SCHEMA)
    rows.write.parquet(bronze)
    warehouse.publish_silver_view(spark, bronze, "live_silver")
    assert spark.table("live_silver").count() == 1
    rows.write.mode("append").parquet(bronze)
    assert spark.table("live_silver").count() == 2
    assert spark.table("live_silver").first()["bitcoin_usd"] == 1.0


def test_refresh_of_an_empty_lake(spark, tmp_path):
    (tmp_path / "bronze").mkdir()
    warehouse.refresh(spark, str(tmp_path / "bronze"), str(tmp_path / "gold"), "empty_silver")
    assert spark.table("empty_silver").count() == 0
    assert warehouse.read_gold(spark, str(tmp_path / "gold")).count() == 0


def test_an_earlier_copy_that_arrives_later_wins(spark, tmp_path):
    landing, out, chk = (str(tmp_path / n) for n in ("topic", "out", "chk"))
    for minute, key in ((5, None), (3, None), (4, None), (1, bytearray(b"p"))):
        row = (key, bytearray(b"body"), "t", 0, minute, HOUR + dt.timedelta(minutes=minute), 1)
        spark.createDataFrame([row], TOPIC_SCHEMA).write.mode("append").parquet(landing)
        stream = topic.read_archive(spark, landing, stream=True)
        ingest.run_to_end(stateful.start_dedup(stream, out, chk, ingest.DRAIN))
    found = {(r["key"] and bytes(r["key"]), r["offset"]) for r in stateful.read_dedup(spark, out).collect()}
    assert found == {(None, 3), (b"p", 1)}


def test_trends_start_with_a_batch_without_ticks(spark, tmp_path):
    landing, out, chk = (str(tmp_path / n) for n in ("topic", "out", "chk"))
    for offset, value in enumerate((b"no quote", b'{"ingested_at": 1709251200, "metrics": {"bitcoin": {"usd": 2}}}')):
        row = (None, bytearray(value), "t", 0, offset, HOUR, 1)
        spark.createDataFrame([row], TOPIC_SCHEMA).write.mode("append").parquet(landing)
        stream = topic.read_archive(spark, landing, stream=True)
        ingest.run_to_end(stateful.start_hourly_trends(stream, out, chk, ingest.DRAIN))
        assert stateful.read_hourly_trends(spark, out).count() == offset


def _responses(spark):
    at = dt.datetime(2024, 3, 1, 0, 10)
    bodies = ['{"bitcoin": {"usd": 2}}', "<html>", '{"bitcoin": {"usd": 4}}']
    return spark.createDataFrame([(i, "p", at, 200, None, 5, b) for i, b in enumerate(bodies)], RESPONSE_SCHEMA)


def test_published_messages_can_be_ingested(spark, tmp_path):
    source, out = str(tmp_path / "responses"), str(tmp_path / "topic")
    _responses(spark).write.parquet(source)
    stream = spark.readStream.schema(RESPONSE_SCHEMA).parquet(source)
    ingest.run_to_end(publish.start_publish_archive(stream, out, str(tmp_path / "chk"), ingest.DRAIN))
    messages = topic.read_archive(spark, out)
    assert [r["key"] for r in messages.collect()] == [None, None]
    query = ingest.start_ingest(topic.read_archive(spark, out, stream=True), str(tmp_path / "b"), str(tmp_path / "c"), ingest.DRAIN)
    ingest.run_to_end(query)
    assert sorted(r["bitcoin_price"] for r in lake.read_bronze(spark, str(tmp_path / "b")).collect()) == [2.0, 4.0]


def test_delivery_audit(spark):
    at = dt.datetime(2024, 3, 1, 0, 10, 1)
    sent = [(0, at), (0, at + dt.timedelta(seconds=9)), (None, at), (7, at)]
    messages = spark.createDataFrame(sent, "poll_id long, timestamp timestamp")
    rows = sorted(responses.delivery_audit(_responses(spark), messages).collect())
    assert [(r["publishable"], r["messages"], r["latency_us"]) for r in rows] == [
        (True, 2, 1_000_000), (False, 0, None), (True, 0, None)
    ]
    assert {r["poll_id"] for r in responses.unclaimed_messages(_responses(spark), messages).collect()} == {None, 7}


def test_gaps_take_the_last_finite_mean_of_any_age(spark):
    rows = [(-2000, 1.0, None, 7.0, 4), (0, NAN, None, 8.0, 2), (2, 3.0, float("inf"), None, 1), (900, 4.0, 5.0, None, 1)]
    end = HOUR + dt.timedelta(hours=902)
    found = sorted(quality.filled_series(spark, _gold(spark, rows), str(HOUR), str(end)).collect())
    last, want = [1.0, None, 7.0], []
    known = {h: values for h, *values in rows}
    for h in range(902):
        *means, ticks = known.get(h, (None, None, None, 0))
        last = [m if m is not None and abs(m) < float("inf") else old for m, old in zip(means, last)]
        want.append((HOUR + dt.timedelta(hours=h), *last, ticks))
    assert [tuple(r) for r in found] == want


def test_other_sessions_read_gold_by_name_and_see_it_lag(spark, tmp_path):
    bronze, root = str(tmp_path / "bronze"), str(tmp_path / "gold")
    ticks = spark.createDataFrame([(0, 1.0, None, None), (60, 3.0, None, None), (None, 1.0, None, None)], BRONZE_SCHEMA)
    late = spark.createDataFrame([(120, 5.0, None, None), (3600, 5.0, None, None)], BRONZE_SCHEMA)
    ticks.write.parquet(bronze)
    warehouse.refresh(spark, bronze, root)
    warehouse.publish_silver_view(spark, bronze, "shared_silver", lasting=True)
    warehouse.publish_gold_view(spark, root, "shared_gold")
    late.write.mode("append").parquet(bronze)

    def audit():
        other = spark.newSession()
        rows = warehouse.staleness(other.table("shared_silver"), other.table("shared_gold")).collect()
        return sorted((r["trend_hour"].hour, r["silver_ticks"], r["gold_ticks"]) for r in rows)

    assert audit() == [(0, 3, 2), (1, 1, 0)]
    warehouse.late_merge(spark, root, late, lake.read_bronze(spark, bronze))
    warehouse.publish_gold_view(spark, root, "shared_gold")
    assert audit() == [(0, 3, 3), (1, 1, 1)]
