"""Gold as known by day, and purchases at the price in force, against plain recomputation."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quotelake.operators import asof
from quotelake.plans import pipelines, reports
from quotelake.sources.tables import load
from tests.support import data_dir, same_rows

START = dt.datetime(2024, 3, 1)


def test_each_day_knows_what_had_arrived(spark):
    tables = data_dir("sf0.001")
    messages = load(spark, tables, "feed_messages")
    known = [r.asDict() for r in reports.gold_known_by_day(spark, tables).collect()]
    days = sorted({r["known_on"] for r in known})
    assert len({(r["trend_hour"], r["known_on"]) for r in known}) == len(known) > len({r["trend_hour"] for r in known})
    for day in (days[0], days[len(days) // 2], days[-1]):
        newest = {}
        for r in sorted(known, key=lambda r: r["known_on"]):
            if r["known_on"] <= day:
                newest[r["trend_hour"]] = tuple(v for k, v in r.items() if k != "known_on")
        arrived = messages.where(F.to_date("timestamp") <= F.lit(day))
        ok, message = same_rows(newest.values(), pipelines.messages_to_gold(arrived).collect())
        assert ok, message


def test_purchases_take_the_price_in_force(spark):
    draw = random.Random(4)
    values = [None, float("nan"), float("inf"), 0.0, -2.0, 1.5, 2.0, 4.0, 8.0]
    ticks = [(START + dt.timedelta(seconds=draw.randint(0, 4 * 86400)), *draw.choices(values, k=3)) for _ in range(300)]
    ticks += [(ticks[0][0], 3.0, 5.0, None), (ticks[0][0], 5.0, 3.0, None), ticks[1], (None, 9.0, 9.0, 9.0)]
    times = [START + dt.timedelta(seconds=draw.uniform(-86400, 7 * 86400)) for _ in range(200)]
    times += [ticks[0][0], ticks[0][0] - dt.timedelta(microseconds=1), ticks[0][0], None]
    bought = [(i // 2, t, 10.0) for i, t in enumerate(times)]

    def price(at, asset):
        usable = [(t[0], t[asset]) for t in ticks if at and t[0] and t[0] <= at and t[asset] and 0 < t[asset] < float("inf")]
        return max(usable, default=(None, None))[1]

    want = [(*b, *(v for a in (1, 2, 3) for p in [price(b[1], a)] for v in (p, p and b[2] / p))) for b in bought]
    purchases = spark.createDataFrame(bought, "id long, bought_at timestamp_ntz, usd double")
    silver = spark.createDataFrame(ticks, "extracted_at timestamp_ntz, bitcoin_usd double, ethereum_usd double, solana_usd double")
    ok, message = same_rows(asof.at_market_price(purchases, silver).collect(), want)
    assert ok, message
    assert {r["bitcoin_price"] for r in asof.at_market_price(purchases, silver.where("false")).collect()} == {None}
    assert asof.at_market_price(purchases.where("false"), silver).collect() == []
