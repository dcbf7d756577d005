"""Refreshes that overlap, and refreshes that are tested before readers get them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelake.plans import warehouse
from quotelake.sources import lake
from quotelake.spec import BRONZE_SCHEMA

HOUR = 1_700_002_800


def _land(spark, path, *rows):
    spark.createDataFrame([(t, *p) for t, p in rows], BRONZE_SCHEMA).write.mode("append").parquet(path)


@pytest.mark.parametrize("older_last", [True, False])
def test_the_newer_lake_wins_in_any_order(spark, tmp_path, older_last):
    bronze, root, name = str(tmp_path / "bronze"), str(tmp_path / "gold"), f"overlapping_{older_last}".lower()
    _land(spark, bronze, (HOUR, (1.0, 1.0, 1.0)))
    older = warehouse.begin_refresh(spark, bronze, root)
    _land(spark, bronze, (HOUR + 1, (3.0, 3.0, 3.0)))
    newer = warehouse.begin_refresh(spark, bronze, root)
    first, last = (newer, older) if older_last else (older, newer)
    first.finish(name)
    assert [tuple(r)[1:] for r in spark.newSession().table(name).collect()] == [
        (2.0, 2.0, 2.0, 2) if older_last else (1.0, 1.0, 1.0, 1)
    ]
    last.finish(name)
    assert [tuple(r)[1:] for r in spark.newSession().table(name).collect()] == [(2.0, 2.0, 2.0, 2)]
    assert len(lake.versions(spark, root)) == 2


def test_writers_at_once_claim_numbers_of_their_own(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda _: lake.claim_number(spark, str(tmp_path)), range(24)))
    assert sorted(numbers) == list(range(1, 25))


def test_a_refresh_that_fails_its_tests_stays_hidden(spark, tmp_path):
    bronze, root = str(tmp_path / "bronze"), str(tmp_path / "gold")
    _land(spark, bronze, (HOUR, (1.0, 1.0, 1.0)))
    warehouse.refresh(spark, bronze, root)
    _land(spark, bronze, (HOUR + 3600, (None, -3.0, float("inf"))), (HOUR + 3601, (None, 0.0, 5.0)))

    def failures(report):
        return {(r["table_name"], r["column_name"], r["test"]): r["failing_rows"] for r in report.collect() if r["failing_rows"]}

    strict = warehouse.begin_refresh(spark, bronze, root).finish_tested(blocking=["bitcoin_usd"])
    assert strict.count() == 16 and {r["column_name"] for r in strict.where("blocking").collect()} == {"bitcoin_usd"}
    silver = {("silver", "bitcoin_usd", "not_null"): 2, ("silver", "ethereum_usd", "positive"): 2, ("silver", "solana_usd", "positive"): 1}
    assert {k: v for k, v in failures(strict).items() if k[0] == "silver"} == silver
    assert warehouse.read_gold(spark, root).count() == 1

    report = warehouse.begin_refresh(spark, bronze, root).finish_tested()
    assert failures(report) == failures(strict)
    assert failures(report)[("gold", "avg_bitcoin_price", "not_null")] == 1
    assert warehouse.read_gold(spark, root).count() == 2


def test_repeated_values_fail_as_rows(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "hour int")
    found = {r["test"]: r["failing_rows"] for r in warehouse.failing_rows(rows, "t", unique=["hour"]).collect()}
    assert found == {"not_null": 2, "unique": 2}
    empty = warehouse.failing_rows(rows.where("false"), "t", unique=["hour"]).collect()
    assert [r["failing_rows"] for r in empty] == [0, 0]
