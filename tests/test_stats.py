"""Statistics against brute-force computations over the collected inputs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from quotelake.operators import forecast
from quotelake.plans import reports
from quotelake.sources.tables import load
from quotelake.spec import GOLD_SCHEMA
from tests.support import data_dir

ASSETS = ("bitcoin", "ethereum", "solana")


def _finite(v) -> bool:
    return v is not None and math.isfinite(v)


def test_ema_matches_sequential_loop(spark):
    tables = data_dir("sf0.01")
    gold = sorted(reports.gold_hourly_trends(spark, tables).collect(), key=lambda r: r["trend_hour"])
    got = {r["trend_hour"]: r for r in reports.gold_ema(spark, tables).collect()}
    alpha = 2 / 25
    e = {a: None for a in ASSETS}
    for row in gold:
        for a in ASSETS:
            m = row[f"avg_{a}_price"]
            if _finite(m):
                e[a] = m if e[a] is None else alpha * m + (1 - alpha) * e[a]
            g = got[row["trend_hour"]][f"{a}_ema"]
            assert (g is None and e[a] is None) or math.isclose(g, e[a], rel_tol=1e-9)


def test_correlation_and_trend_fit_match_numpy(spark):
    tables = data_dir("sf0.01")
    gold = reports.gold_hourly_trends(spark, tables).toPandas()
    corr = {(r["asset_a"], r["asset_b"]): r for r in reports.asset_correlation(spark, tables).collect()}
    for i, a in enumerate(ASSETS):
        for b in ASSETS[i + 1:]:
            x, y = gold[f"avg_{a}_price"], gold[f"avg_{b}_price"]
            ok = np.isfinite(x) & np.isfinite(y)
            assert corr[(a, b)]["hours"] == ok.sum()
            assert math.isclose(corr[(a, b)]["correlation"], np.corrcoef(x[ok], y[ok])[0, 1], rel_tol=1e-9)
    fit = {r["asset"]: r for r in reports.asset_trend_fit(spark, tables).collect()}
    origin = pd.Timestamp("2024-03-01 00:00:00")
    for a in ASSETS:
        m = gold[f"avg_{a}_price"]
        ok = np.isfinite(m)
        t = ((gold["trend_hour"] - origin) / pd.Timedelta(hours=1))[ok].to_numpy()
        slope, intercept = np.polyfit(t, m[ok].to_numpy(), 1)
        r2 = np.corrcoef(t, m[ok])[0, 1] ** 2
        assert fit[a]["hours"] == ok.sum()
        assert math.isclose(fit[a]["slope_per_hour"], slope, rel_tol=1e-6)
        assert math.isclose(fit[a]["intercept"], intercept, rel_tol=1e-6)
        assert math.isclose(fit[a]["r2"], r2, rel_tol=1e-6)


def _rank_ok(values, v, q) -> bool:
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n


def test_daily_quantiles_within_rank_bound(spark):
    tables = data_dir("sf0.01")
    long = reports.silver_long_ticks(spark, tables).toPandas()
    long = long[np.isfinite(long["price_usd"])]
    long["day"] = long["extracted_at"].dt.date
    groups = {k: list(g["price_usd"]) for k, g in long.groupby(["day", "asset"])}
    for r in reports.approx_daily_price_quantiles(spark, tables).collect():
        vals = groups[(r["trend_day"], r["asset"])]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q)


def test_rolling_windows_cover_twenty_four_hours(spark):
    tables = data_dir("sf0.01")
    hourly = {r["trend_hour"]: r["total_heartbeat_ticks_received"]
              for r in reports.gold_hourly_trends(spark, tables).collect()}
    for r in reports.gold_rolling_24h(spark, tables).collect():
        h = pd.Timestamp(r["trend_hour"])
        want = sum(v for k, v in hourly.items() if h - pd.Timedelta(hours=23) <= pd.Timestamp(k) <= h)
        assert r["ticks_24h"] == want


def test_forecast_model_holds_out_the_latest_hours(spark):
    tables = data_dir("sf0.01")
    gold = reports.gold_hourly_trends(spark, tables).toPandas()
    last = gold["trend_hour"].max()
    for r in reports.price_forecast_model(spark, tables).collect():
        assert r["train_hours"] > r["test_hours"] > 0
        # A linear model on lags must not do much worse than repeating the last hour.
        assert r["rmse"] <= 1.5 * r["naive_rmse"]
        assert pd.Timestamp(r["forecast_hour"]) == last + pd.Timedelta(hours=1)
        series = gold[f"avg_{r['asset']}_price"]
        assert series.min() * 0.5 <= r["forecast"] <= series.max() * 1.5


def test_backtest_tells_a_predictable_series_from_a_constant_one(spark):
    start = dt.datetime(2024, 3, 1)
    # Bitcoin swings by the hour of day, ether never moves, solana has too few hours.
    rows = [(start + dt.timedelta(hours=i), 100 + 10 * math.sin(i * math.pi / 12), 5.0, 1.0 if i < 3 else None, 1) for i in range(200)]
    found = forecast.backtest(spark.createDataFrame(rows, GOLD_SCHEMA), periods=3).collect()
    spans = {a: [(r["first_hour"], r["last_hour"], r["hours"]) for r in found if r["asset"] == a] for a in ("bitcoin", "ethereum", "solana")}
    assert spans["solana"] == [] and len(spans["bitcoin"]) == 2 and spans["bitcoin"] == spans["ethereum"]
    assert spans["bitcoin"][-1][1] == rows[-1][0] and spans["bitcoin"][1][0] == spans["bitcoin"][0][1] + dt.timedelta(hours=1)
    assert {(r["asset"], r["beats_naive"]) for r in found} == {("bitcoin", True), ("ethereum", False)}
