"""Lake and warehouse jobs on small rows built by the tests (made-up ticks)."""

from __future__ import annotations

import uuid

from quotelake.operators import layers
from quotelake.plans import warehouse
from quotelake.sources import lake, topic
from quotelake.spec import TOPIC_SCHEMA
from quotelake.streaming import ingest
from tests.support import same_rows

BRONZE = "extraction_timestamp long, bitcoin_price double, ethereum_price double, solana_price double"
H = 1709251200  # 2024-03-01 00:00:00 UTC

TICKS = [
    (H, 60000.125, 3000.0, 100.0), (H, 60000.125, 3000.0, 100.0), (H + 10, None, None, None),
    (None, 1.0, 2.0, 3.0), (H + 3600, float("nan"), 3001.5, 101.0), (H + 7200, 60010.0, None, 99.99),
]
LATE = [(H + 20, 60002.0, 3002.0, 102.0), (H + 86400, 61000.0, 3100.0, 110.0), (H, 60000.125, 3000.0, 100.0)]


def _folder(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def test_versioned_table_serves_the_newest_commit(spark, tmp_path):
    root = _folder(tmp_path, "gold")
    assert lake.current_path(spark, root) is None
    lake.publish(spark, spark.createDataFrame(TICKS, BRONZE), root)
    lake.publish(spark, spark.createDataFrame(LATE, BRONZE), root)
    assert lake.versions(spark, root) == [1, 2]
    assert sorted(map(str, lake.read_table(spark, root).collect())) == sorted(
        map(str, spark.createDataFrame(LATE, BRONZE).collect())
    )


def test_compaction_keeps_rows_and_is_stable(spark, tmp_path):
    root = _folder(tmp_path, "bronze")
    df = spark.createDataFrame(TICKS * 50, BRONZE).repartition(20)
    lake.publish(spark, df, root)
    lake.compact(spark, lake.current_path(spark, root), root)
    once = lake.read_table(spark, root).collect()
    lake.compact(spark, lake.current_path(spark, root), root)
    twice = lake.read_table(spark, root).collect()
    assert same_rows(once, df.collect())[0] and same_rows(twice, once)[0]
    assert len(lake.read_table(spark, root).inputFiles()) == 1


def test_stream_sink_read_ignores_uncommitted_files(spark, tmp_path):
    landing, bronze, chk = (_folder(tmp_path, n) for n in ("topic", "bronze", "chk"))
    msgs = [(None, b'{"ingested_at": %d, "metrics": {"bitcoin": {"usd": %d}}}' % (H + i, i), "t", 0, i,
             None, 0) for i in range(20)]
    spark.createDataFrame(msgs, TOPIC_SCHEMA).coalesce(2).write.parquet(landing)
    ingest.run_to_end(ingest.start_ingest(topic.read_archive(spark, landing, stream=True), bronze, chk, ingest.DRAIN))
    spark.createDataFrame(TICKS, BRONZE).write.mode("append").parquet(bronze)
    got = lake.read_bronze(spark, bronze).collect()
    assert sorted(r["extraction_timestamp"] for r in got) == [H + i for i in range(20)]
    # A restart without new messages adds nothing.
    ingest.run_to_end(ingest.start_ingest(topic.read_archive(spark, landing, stream=True), bronze, chk, ingest.DRAIN))
    assert lake.read_bronze(spark, bronze).count() == 20


def test_refresh_and_late_merge_agree(spark, tmp_path):
    bronze, gold_a, gold_b = (_folder(tmp_path, n) for n in ("bronze", "gold-a", "gold-b"))
    spark.createDataFrame(TICKS, BRONZE).write.parquet(bronze)
    warehouse.refresh(spark, bronze, gold_a)
    warehouse.refresh(spark, bronze, gold_b)
    late = spark.createDataFrame(LATE, BRONZE)
    late.write.mode("append").parquet(bronze)
    warehouse.refresh(spark, bronze, gold_a)
    result = warehouse.late_merge(spark, gold_b, late, lake.read_bronze(spark, bronze))
    touched = sorted(str(r[0]) for r in result.touched_hours.collect())
    assert touched == ["2024-03-01 00:00:00", "2024-03-02 00:00:00"]
    refreshed = warehouse.read_gold(spark, gold_a).collect()
    merged = warehouse.read_gold(spark, gold_b).collect()
    assert same_rows(merged, refreshed)[0]
    # Merging the same load again changes nothing.
    warehouse.late_merge(spark, gold_b, late, lake.read_bronze(spark, bronze))
    assert same_rows(warehouse.read_gold(spark, gold_b).collect(), refreshed)[0]
    expected = layers.gold(layers.silver(spark.createDataFrame(TICKS + LATE, BRONZE))).collect()
    assert same_rows(refreshed, expected)[0]


def test_partitioned_bronze_round_trip(spark, tmp_path):
    path = _folder(tmp_path, "by-date")
    df = spark.createDataFrame(TICKS + LATE, BRONZE)
    lake.write_bronze_partitioned(df, path)
    day = lake.read_bronze_date(spark, path, "2024-03-01").collect()
    assert len(day) == 7 and all(str(r["ingest_date"]) == "2024-03-01" for r in day)
    back = spark.read.parquet(path).select(*df.columns).collect()
    assert same_rows(back, df.collect())[0]


def test_date_partitioned_stream_and_named_views(spark, tmp_path):
    landing, bronze, chk, gold_root = (_folder(tmp_path, n) for n in ("topic", "bronze", "chk", "gold"))
    msgs = [(None, b'{"ingested_at": %d, "metrics": {"bitcoin": {"usd": 1}}}' % (H + i * 43200), "t", 0, i,
             None, 0) for i in range(4)] + [(None, b"not json", "t", 0, 9, None, 0)]
    spark.createDataFrame(msgs, TOPIC_SCHEMA).write.parquet(landing)
    q = ingest.start_ingest(topic.read_archive(spark, landing, stream=True), bronze, chk, ingest.DRAIN,
                            partition_by_date=True)
    ingest.run_to_end(q)
    dates = sorted(str(r[0]) for r in spark.read.parquet(bronze).select("ingest_date").collect())
    assert dates == ["2024-03-01", "2024-03-01", "2024-03-02", "2024-03-02", "None"]
    warehouse.refresh(spark, bronze, gold_root, view="silver_view")
    assert spark.table("silver_view").count() == 4
    warehouse.publish_gold_view(spark, gold_root, "gold_view")
    assert spark.sql("SELECT sum(total_heartbeat_ticks_received) FROM gold_view").first()[0] == 4


def test_lake_options_name_no_credentials():
    opts = lake.lake_options("http://store:9000", ssl=False)
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert not any("key" in k for k in opts)


def test_failed_version_is_skipped(spark, tmp_path):
    root = _folder(tmp_path, "table")
    lake.publish(spark, spark.createDataFrame(TICKS, BRONZE), root)
    # A version folder without its commit marker, as a failed write leaves it.
    spark.createDataFrame(LATE, BRONZE).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}/v=2")
    assert lake.versions(spark, root) == [1]
    assert lake.read_table(spark, root).count() == len(TICKS)
    assert lake.publish(spark, spark.createDataFrame(LATE, BRONZE), root).endswith("v=3")
    assert lake.read_table(spark, root).count() == len(LATE)


def test_kafka_source_options():
    opts = topic.kafka_source_options("broker:9092", "market_quotes")
    assert opts["startingOffsets"] == "latest" and opts["failOnDataLoss"] == "false"
    back = topic.kafka_source_options("broker:9092", "market_quotes", starting_timestamp_ms=1710892800000)
    assert back["startingTimestamp"] == "1710892800000" and "startingOffsets" not in back
    assert topic.kafka_sink_options("broker:9092", "market_quotes")["kafka.acks"] == "1"


def test_gold_report_replaces_the_stored_table(spark):
    from quotelake import session
    from quotelake.plans import reports
    from tests.support import data_dir

    root = session.warehouse_path(spark, "gold")
    small = reports.gold_hourly_trends(spark, data_dir("sf0.001")).count()
    first = lake.versions(spark, root)[-1]
    large = reports.gold_hourly_trends(spark, data_dir("sf0.01")).count()
    assert lake.versions(spark, root)[-1] == first + 1
    assert warehouse.read_gold(spark, root).count() == large != small
