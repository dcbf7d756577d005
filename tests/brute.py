"""Brute-force reference computations in plain Python, for comparing with Spark results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

MIN_S, MAX_S = -62135596800, 253402300799
ASSETS = ("bitcoin", "ethereum", "solana")


def cents(p: float) -> int:
    """r(p * 100): the double product rounded half away from zero, exactly."""
    return int(Decimal(p * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def silver_price(p):
    if p is None or math.isnan(p) or math.isinf(p):
        return p
    return cents(p) / 100


def cent_mean(values):
    """Exact mean of cent values, half away from zero; NaN/inf as double arithmetic."""
    vals = [v for v in values if v is not None]
    if any(math.isnan(v) for v in vals) or (float("inf") in vals and float("-inf") in vals):
        return float("nan")
    if float("inf") in vals:
        return float("inf")
    if float("-inf") in vals:
        return float("-inf")
    if not vals:
        return None
    mean = Fraction(sum(cents(v) for v in vals), len(vals))
    q = math.floor(abs(mean) + Fraction(1, 2))
    return (q if mean >= 0 else -q) / 100


def hour_of(s: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s - s % 3600)


def gold(ticks):
    """Gold rows from (epoch seconds, bitcoin, ethereum, solana) Bronze tuples."""
    groups: dict = {}
    for s, *prices in ticks:
        if s is None or not MIN_S <= s <= MAX_S:
            continue
        groups.setdefault(hour_of(s), []).append([silver_price(p) for p in prices])
    return [
        (h, *[cent_mean([r[i] for r in rows]) for i in range(3)], len(rows))
        for h, rows in groups.items()
    ]
