"""Reports against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from quotelake.plans import reports
from quotelake.plans.reference_sql import BY_QUERY
from tests.support import data_dir, duck, same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_report_matches_reference_sql(spark, folder, name):
    tables = data_dir(folder)
    got = getattr(reports, name)(spark, tables).collect()
    want = duck(tables).execute(BY_QUERY[name]).fetchall()
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_history_order_is_part_of_the_result(spark):
    tables = data_dir("sf0.01")
    newest = [r["trend_hour"] for r in reports.gold_history_newest_first(spark, tables).collect()]
    oldest = [r["trend_hour"] for r in reports.gold_history_oldest_first(spark, tables).collect()]
    assert newest == sorted(newest, reverse=True) and len(set(newest)) == len(newest)
    assert oldest == list(reversed(newest))


@pytest.mark.parametrize(
    "name", ["gold_hourly_trends", "dense_hourly_series", "gold_rolling_24h", "missing_hours", "gold_hourly_change"]
)
def test_reports_do_not_follow_a_daylight_saving_session_zone(spark, name):
    tables = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = getattr(reports, name)(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = duck(tables).execute(BY_QUERY[name]).fetchall()
    ok, msg = same_rows(got, want)
    assert ok, msg
