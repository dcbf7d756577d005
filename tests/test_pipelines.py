"""End-to-end runs against brute-force Python over the collected raw rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from quotelake.plans import reports
from quotelake.sources.tables import load
from tests import brute
from tests.support import data_dir, same_rows


def test_gold_from_bronze_brute_force(spark):
    tables = data_dir("odd")
    rows = [tuple(r) for r in load(spark, tables, "bronze_ticks").collect()]
    ok, msg = same_rows(reports.gold_hourly_trends(spark, tables).collect(), brute.gold(rows))
    assert ok, msg
