"""Unusual but legal inputs give rows, not errors."""

from __future__ import annotations

import datetime as dt
import json
import random
from fractions import Fraction
from quotelake.operators import forecast, quality
from quotelake.operators.layers import gold, silver
from quotelake.plans import warehouse
from quotelake.spec import BRONZE_SCHEMA, GOLD_SCHEMA, TOPIC_SCHEMA


def test_the_smallest_stamp_is_late(spark):
    body = json.dumps({"ingested_at": -(2**63), "metrics": {}}).encode()
    row = (None, body, "t", 0, 0, dt.datetime(2024, 3, 1), 1)
    late = quality.late_messages(spark.createDataFrame([row], TOPIC_SCHEMA)).collect()
    assert [r["lag_seconds"] for r in late] == [2**63 - 1]


def _gold(spark, hours):
    rows = [(dt.datetime(*h), 100.0 + i, None, None, 1) for i, h in enumerate(hours)]
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def test_every_asset_has_a_forecast_row(spark):
    rows = forecast.forecast(_gold(spark, [(2024, 3, 1, h) for h in range(3)])).collect()
    assert {(r["asset"], r["forecast_hour"], r["forecast"]) for r in rows} == {
        ("bitcoin", dt.datetime(2024, 3, 1, 3), None), ("ethereum", None, None), ("solana", None, None)
    }


def test_no_forecast_for_an_hour_that_has_passed(spark):
    hours = [(2024, 3, 1 + h // 24, h % 24) for h in range(40) if h != 37]
    row = next(r for r in forecast.forecast(_gold(spark, hours)).collect() if r["asset"] == "bitcoin")
    assert row["forecast_hour"] == dt.datetime(2024, 3, 2, 16) and row["forecast"] is None


def test_an_empty_gold_table_can_be_read(spark, tmp_path):
    empty = gold(silver(spark.createDataFrame([], BRONZE_SCHEMA)))
    warehouse.save_gold(spark, empty, str(tmp_path))
    assert warehouse.read_gold(spark, str(tmp_path)).collect() == []


def test_huge_prices_have_an_exact_mean_in_any_order(spark):
    draw = random.Random(4)
    hours = [[1e20, -1e20, 1.0], [1e15, -1e15, 0.01], [9e23, 9e23, 8e23], [-1e18, 0.0, 0.25, 0.0]] + [
        [round(draw.choice([1, -1]) * draw.random() * 10 ** draw.randint(0, 23), 2) for _ in range(draw.randint(1, 9))] for _ in range(40)
    ]
    want = {}
    for i, prices in enumerate(hours):
        rounded = [p * 100 / 100 for p in prices]  # Silver's own arithmetic, on prices of whole cents
        cents = sum(Fraction(p) * 100 if abs(p) >= 2**46 else round(p * 100) for p in rounded)
        mean = (abs(cents) * 2 + len(prices)) // (2 * len(prices))
        want[i] = float(Fraction(mean if cents >= 0 else -mean, 100))
    for order in range(3):
        rows = [(i * 3600, p, None, None) for i, prices in enumerate(hours) for p in prices]
        random.Random(order).shuffle(rows)
        found = gold(silver(spark.createDataFrame(rows, BRONZE_SCHEMA).repartition(order + 1))).collect()
        assert {r["trend_hour"].hour + 24 * (r["trend_hour"].day - 1): r["avg_bitcoin_price"] for r in found} == want
