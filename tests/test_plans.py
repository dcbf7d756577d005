"""Physical plans: shuffles, pushdown, pruning, partial aggregation and top-k."""

from __future__ import annotations

import re

from quotelake.plans import reports
from tests.support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


def test_silver_is_narrow_and_pushes_the_time_filter(spark):
    plan = _plan(reports.silver_clean(spark, data_dir("sf0.01")))
    assert _exchanges(plan) == 0
    assert "PushedFilters: [IsNotNull(extraction_timestamp), GreaterThanOrEqual(extraction_timestamp" in plan


def test_gold_shuffles_once_after_partial_aggregation(spark):
    plan = _plan(reports.gold_hourly_trends_float(spark, data_dir("sf0.01")))
    plan_exact = reports.daily_market_trends(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for p in (plan, plan_exact):
        assert _exchanges(p) == 1
        assert "partial_sum" in p or "partial_avg" in p


def test_flatten_has_no_shuffle_and_no_row_udf(spark):
    from quotelake.operators import envelopes
    from quotelake.sources.tables import load

    plan = _plan(envelopes.flatten(load(spark, data_dir("sf0.01"), "feed_messages")))
    assert _exchanges(plan) == 0
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_latest_is_a_top_one(spark):
    plan = _plan(reports.latest_scorecard(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject(limit=1" in plan


def test_spikes_broadcast_the_hourly_means(spark):
    plan = _plan(reports.price_spike_ticks(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_report_periods_reach_the_scan(spark):
    from quotelake.operators import layers
    from quotelake.sources.tables import load

    bronze = load(spark, data_dir("sf0.01"), "bronze_ticks")
    period = layers.silver(layers.bronze_between(bronze, reports.PERIOD_START, reports.PERIOD_END))
    plan = _plan(period)
    assert "GreaterThanOrEqual(extraction_timestamp,1709251200)" in plan
    assert "LessThan(extraction_timestamp,1711584000)" in plan or "LessThan(e" in plan


def test_revision_diff_scans_each_load_once(spark):
    plan = _plan(reports.late_revision_diff(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 2
