"""Dashboard reads: labels, scorecard, previews and the empty-mart check."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelake.functions.money import usd_label
from quotelake.operators import serving
from quotelake.plans import reports
from quotelake.spec import GOLD_SCHEMA
from tests.support import data_dir


def test_usd_labels(spark):
    values = [67000.5, 42005.0, 1.0, -5.25, 3044.07, 1234567.89, 0.01, -0.5, None,
              float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(usd_label(F.col("x"))).collect()]
    assert got == ["$67,000.5", "$42,005.0", "$1.0", "$-5.25", "$3,044.07", "$1,234,567.89", "$0.01",
                   "$-0.5", None, "$nan", "$inf", "$-inf"]


def test_labels_match_python_formatting_on_gold(spark):
    tables = data_dir("sf0.01")
    gold = {r["trend_hour"]: r for r in reports.gold_hourly_trends(spark, tables).collect()}
    for r in reports.gold_usd_labels(spark, tables).collect():
        for a in ("bitcoin", "ethereum", "solana"):
            v = gold[r["trend_hour"]][f"avg_{a}_price"]
            assert r[f"{a}_label"] == (None if v is None else f"${v:,}")


def test_scorecard_is_the_last_hour(spark):
    tables = data_dir("sf0.01")
    card = reports.latest_scorecard(spark, tables).collect()
    last = reports.gold_history_oldest_first(spark, tables).collect()[-1]
    assert len(card) == 1 and card[0]["trend_hour"] == last["trend_hour"]
    assert card[0]["ticks"] == last["total_heartbeat_ticks_received"]


def test_previews_and_has_data(spark):
    tables = data_dir("sf0.01")
    silver = reports.silver_clean(spark, tables).collect()
    preview = reports.silver_preview(spark, tables).collect()
    assert len(preview) == 3 and all(r in silver for r in preview)
    gold = reports.gold_hourly_trends(spark, tables).collect()
    five = reports.gold_preview(spark, tables).collect()
    assert len(five) == 5 and len(set(five)) == 5 and all(r in gold for r in five)
    assert reports.mart_has_data(spark, tables).collect()[0]["has_data"] is True
    empty = spark.createDataFrame([], GOLD_SCHEMA)
    assert serving.has_data(empty).collect()[0]["has_data"] is False
    assert serving.scorecard(empty).count() == 0


def test_price_series_has_three_rows_per_hour(spark):
    tables = data_dir("odd")
    gold = reports.gold_hourly_trends(spark, tables).count()
    series = reports.asset_price_series(spark, tables)
    assert series.count() == 3 * gold
    assert {r[0] for r in series.select("asset").distinct().collect()} == {"bitcoin", "ethereum", "solana"}


def test_has_data_follows_usable_times(spark):
    from quotelake.operators import layers

    schema = "extraction_timestamp long, bitcoin_price double, ethereum_price double, solana_price double"
    unusable = spark.createDataFrame([(None, 1.0, 2.0, 3.0), (253402300800, 1.0, None, None)], schema)
    usable = unusable.unionByName(spark.createDataFrame([(0, None, None, None)], schema))
    for bronze, want in ((unusable, False), (usable, True)):
        silver = layers.silver(bronze)
        assert serving.has_data(silver).first()["has_data"] is want
        assert serving.has_data(layers.gold(silver)).first()["has_data"] is want


def test_scorecard_of_an_empty_lake_has_no_row(spark):
    from quotelake.operators import layers

    schema = "extraction_timestamp long, bitcoin_price double, ethereum_price double, solana_price double"
    bronze = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], schema)
    newest = layers.latest_hour_bronze(bronze)
    assert serving.scorecard(layers.gold(layers.silver(newest))).count() == 0
