"""The daily lake and Gold's retention on small rows built by the tests (made-up ticks), with runs that break off or overlap."""

from __future__ import annotations

import threading

import pytest

from quotelake.operators import layers
from quotelake.plans import retention, warehouse
from quotelake.sources.daily import NO_DATE, DailyLake
from quotelake.sources.state import State
from quotelake.sources import topic
from quotelake.spec import BRONZE_COLUMNS, TOPIC_SCHEMA, WIDE_BRONZE_SCHEMA
from quotelake.streaming import ingest
from tests.support import same_rows

BRONZE = "extraction_timestamp long, bitcoin_price double, ethereum_price double, solana_price double"
H = 1709251200  # 2024-03-01 00:00:00 UTC
D = 86400
OLD = [(H + i * 7000, 60000.125 + i, None if i % 5 else 3000.0, float("nan") if i == 3 else 100.0) for i in range(60)] + [
    (None, 1.0, 2.0, 3.0), (H, 60000.125, 3000.0, 100.0), (H, 60000.125, 3000.0, 100.0), (H * 1000, 5.0, 6.0, 7.0), (5, 1e20, -1e20, 1.0),
]
LATE = [(H + 20, 60002.0, 3002.0, 102.0), (H + 9 * D, 61000.0, None, 110.0), (6, -1e20, 1e20, 1.0), (None, None, None, None)]


def _files(lake):
    files = lake.read().inputFiles()
    return {day: {f for f in files if f"ingest_date={day}/" in f} for day in lake.days()}


def _gold(spark, rows):
    return layers.gold(layers.silver(spark.createDataFrame(rows, BRONZE))).collect()


@pytest.fixture
def lake(spark, tmp_path):
    lake = DailyLake(spark, str(tmp_path / "bronze"))
    for number in range(3):
        assert lake.append(spark.createDataFrame(OLD[number::3], BRONZE).repartition(3), "old", number)
    return lake


def _rows(lake):
    return lake.read().select(*BRONZE_COLUMNS).collect()


def test_a_load_that_comes_again_adds_nothing(spark, lake):
    assert not lake.append(spark.createDataFrame(OLD, BRONZE), "old", 2)
    assert not lake.append(spark.createDataFrame(OLD, BRONZE), "old", 0)
    assert same_rows(_rows(lake), OLD)[0]
    assert lake.append(spark.createDataFrame([], BRONZE), "none") and same_rows(_rows(lake), OLD)[0]


def test_compaction_day_by_day(spark, lake):
    before = _files(lake)
    reader = lake.read()
    assert lake.compact("2024-03-02")
    after = _files(lake)
    assert len(before["2024-03-02"]) > 3 and len(after["2024-03-02"]) == 1
    assert {d: f for d, f in before.items() if d != "2024-03-02"} == {d: f for d, f in after.items() if d != "2024-03-02"}
    assert same_rows(reader.select(*BRONZE_COLUMNS).collect(), OLD)[0], "a reader that began earlier keeps its files"
    lake.append(spark.createDataFrame(LATE, BRONZE), "late")
    for day in lake.days():
        lake.compact(day)
        assert same_rows(_rows(lake), OLD + LATE)[0]
    assert not any(lake.compact(day) for day in lake.days())
    assert all(len(f) == 1 for f in _files(lake).values())


def test_a_large_day_gets_several_files(spark, tmp_path):
    lake = DailyLake(spark, str(tmp_path / "bronze"))
    lake.append(spark.range(200_000).selectExpr(f"{H} + id % {D} AS extraction_timestamp", "rand(1) AS bitcoin_price",
                                                "rand(2) AS ethereum_price", "rand(3) AS solana_price").repartition(40), "many")
    assert lake.compact("2024-03-01", target_bytes=1 << 20)
    files = _files(lake)["2024-03-01"]
    assert 4 <= len(files) <= 8 and lake.read().count() == 200_000


def test_rows_that_land_during_a_compaction_stay(spark, lake, monkeypatch):
    change = State.change

    def late(state, changed):
        monkeypatch.setattr(State, "change", change)
        lake.append(spark.createDataFrame(LATE, BRONZE), "late")
        return change(state, changed)

    monkeypatch.setattr(State, "change", late)
    assert lake.compact("2024-03-01")
    assert same_rows(_rows(lake), OLD + LATE)[0]


def test_a_compaction_that_comes_second_gives_way(spark, lake, tmp_path, monkeypatch):
    change, other = State.change, DailyLake(spark, str(tmp_path / "bronze"))

    def late(state, changed):
        monkeypatch.setattr(State, "change", change)
        assert other.compact("2024-03-01")
        return change(state, changed)

    monkeypatch.setattr(State, "change", late)
    assert not lake.compact("2024-03-01")
    assert same_rows(_rows(lake), OLD)[0]


def test_concurrent_changes_are_all_kept(spark, tmp_path):
    def add(name):
        state = State(spark, str(tmp_path / "state"))
        for i in range(5):
            state.change(lambda now: now | {f"{name}{i}": i})

    threads = [threading.Thread(target=add, args=(n,)) for n in "abc"]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    number, found = State(spark, str(tmp_path / "state")).read()
    assert len(found) == number == 15


@pytest.mark.parametrize("keep_from", ["2024-03-04", "2025-01-01", "1900-01-01"])
def test_gold_outlives_removed_days(spark, lake, tmp_path, keep_from):
    sums, gold = retention.GoldSums(spark, str(tmp_path / "sums")), str(tmp_path / "gold")
    left = retention.trim(lake, sums, keep_from)  # counts what Gold lacks before it removes anything
    assert left == [] and all(day >= keep_from for day in lake.days() if day != NO_DATE)
    for _ in range(2):  # a repeated run changes nothing
        lake.append(spark.createDataFrame(LATE, BRONZE), "late")
        retention.refresh(lake, sums, gold)
        retention.trim(lake, sums, keep_from)
        assert same_rows(warehouse.read_gold(spark, gold).collect(), _gold(spark, OLD + LATE))[0]


def test_files_of_earlier_runs_are_named_not_deleted(spark, lake, tmp_path):
    reader = lake.read()
    again = DailyLake(spark, str(tmp_path / "bronze"))
    left = retention.trim(again, retention.GoldSums(spark, str(tmp_path / "sums")), "2024-03-03")
    assert len(left) >= 6 and all("ingest_date=2024-03-0" in f or "=1970" in f for f in left)
    assert reader.count() == len(OLD) > again.read().count()


def test_a_refresh_that_breaks_off_counts_nothing_twice(spark, lake, tmp_path, monkeypatch):
    sums = retention.GoldSums(spark, str(tmp_path / "sums"))
    with monkeypatch.context() as broken:
        broken.setattr(State, "change", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sums.add_new_loads(lake)
    assert sums.counted() == {}
    sums.add_new_loads(lake)
    assert sums.counted() == {"old": 2} and same_rows(sums.gold().collect(), _gold(spark, OLD))[0]


def test_loads_that_gold_lacks_are_not_merged_into_counted_ones(spark, lake, tmp_path):
    sums = retention.GoldSums(spark, str(tmp_path / "sums"))
    counted = sums.add_new_loads(lake)
    lake.append(spark.createDataFrame(LATE, BRONZE), "late")
    lake.compact("2024-03-01", counted=counted)
    sums.add_new_loads(lake)
    assert same_rows(sums.gold().collect(), _gold(spark, OLD + LATE))[0]
    lake.append(spark.createDataFrame(LATE, BRONZE), "late", 1)
    lake.compact("2024-03-01")
    with pytest.raises(ValueError):
        sums.add_new_loads(lake)


def test_volumes_join_a_lake_that_lacked_them(spark, lake, tmp_path):
    before = _files(lake)
    body = b'{"ingested_at": %d, "metrics": {"bitcoin": {"usd": 5, "usd_24h_vol": %d}}}'
    messages = [(None, body % (H + i, i), "t", 0, i, None, 0) for i in range(20)]
    landing, checkpoint = str(tmp_path / "topic"), str(tmp_path / "chk")
    for part in (messages[:12], messages[12:]):
        spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        ingest.run_to_end(ingest.start_daily_ingest(
            topic.read_archive(spark, landing, stream=True), lake, "topic", checkpoint, ingest.DRAIN))
    wide = lake.read(WIDE_BRONZE_SCHEMA)
    want = [(*r, None, None, None) for r in OLD] + [(H + i, 5.0, None, None, float(i), None, None) for i in range(20)]
    assert same_rows(wide.drop("ingest_date").collect(), want)[0]
    assert same_rows(_rows(lake), [r[:4] for r in want])[0]
    assert all(files <= _files(lake)[day] for day, files in before.items())
