"""Cent rounding, exact cent means and dollar labels.

Prices are doubles. Silver rounds each one to cents as ``r(p * 100) / 100`` with ``r``
rounding half away from zero; the hourly means are then computed *exactly* on whole
cents (a sum of integers is independent of row order and partitioning, unlike a float
sum) and rounded half away from zero once more. NaN and infinities follow double
arithmetic: any NaN, or both infinities, give NaN; one infinity gives itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

# Prices are summed as whole numbers of 64ths of a cent: below this one, a double is taken for the
# cents nearest to it; above it, a double is exactly such a number.
_CENT_LIMIT = float(1 << 46)
# Prices at or above this are averaged in floating point: the sum of a billion smaller ones, and twice that, fit decimal(38,0).
EXACT_LIMIT = 1e24


def _inf() -> Column:
    return F.lit(float("inf"))


def round_cents(price: Column) -> Column:
    """``r(p * 100) / 100``: the double product rounded half away from zero, in dollars.

    Spark's ``round`` on a double rounds half up on its shortest decimal text; for a whole
    number target that equals rounding the binary value, so 100.125 -> 100.13 and
    1.005 -> 1.0 (1.005 * 100 is 100.49999999999999). Null, NaN and infinities pass.
    """
    return F.round(price * F.lit(100), 0) / F.lit(100)


def is_finite(x: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != _inf())


def cent_mean_parts(price: Column, name: str) -> list[Column]:
    """Partial aggregates from which :func:`cent_mean` builds an exact rounded mean.

    All are sums, counts and maxima, so Spark combines them map-side before the shuffle:
    one small row per group and task crosses the network, whatever the group's size.
    """
    finite = is_finite(price)
    small = finite & (F.abs(price) < F.lit(EXACT_LIMIT))
    near = (F.round(price * F.lit(100), 0) * 64).cast("long").cast("decimal(28,0)")
    # Split at 2**32, both parts of a double are exact as longs.
    high = F.floor(price / F.lit(float(1 << 32)))
    low = ((price - high * F.lit(float(1 << 32))) * 64).cast("long")
    far = high.cast("decimal(20,0)") * ((1 << 32) * 6400) + low.cast("decimal(20,0)") * 100
    parts = F.when(F.abs(price) < F.lit(_CENT_LIMIT), near).otherwise(far.cast("decimal(28,0)"))
    return [
        F.sum(F.when(small, parts)).alias(f"{name}__s"),
        F.count(F.when(finite, F.lit(1))).alias(f"{name}__n"),
        F.count(F.when(finite & ~small, F.lit(1))).alias(f"{name}__big"),
        F.sum(F.when(finite, price)).alias(f"{name}__f"),
        F.max(F.isnan(price)).alias(f"{name}__nan"),
        F.max(price == _inf()).alias(f"{name}__pinf"),
        F.max(price == -_inf()).alias(f"{name}__ninf"),
    ]


_PART_MERGE = {
    "s": F.sum, "n": F.sum, "big": F.sum, "f": F.sum, "nan": F.max, "pinf": F.max, "ninf": F.max,
}


def merge_cent_parts(name: str, window: WindowSpec | None = None) -> list[Column]:
    """Aggregates that combine already aggregated :func:`cent_mean_parts` columns.

    Lets a wider bucket (such as a trailing day) be built from hourly partials instead of
    from the ticks again. With a ``window`` they run over its rows.
    """
    merged = {f"{name}__{p}": merge(F.col(f"{name}__{p}")) for p, merge in _PART_MERGE.items()}
    return [(c.over(window) if window else c).alias(n) for n, c in merged.items()]


def cent_mean(name: str) -> Column:
    """Exact mean of the cent values aggregated by :func:`cent_mean_parts`, in dollars.

    With ``m = 64n``, ``sign(s)`` times the whole part of ``(2|s| + m) / 2m`` rounds ``s / m`` half away from zero with
    integer arithmetic only; the remainder is taken off first, as a quotient may exceed a long. Null when the group held no finite price, NaN or infinity.
    """
    c = {p: f"`{name}__{p}`" for p in ("s", "n", "big", "f", "nan", "pinf", "ninf")}
    twice, by = f"(abs({c['s']}) * 2 + {c['n']} * 64)", f"({c['n']} * 128)"
    return F.expr(
        f"""CASE
          WHEN coalesce({c['nan']}, false) OR (coalesce({c['pinf']}, false) AND coalesce({c['ninf']}, false))
            THEN double('NaN')
          WHEN coalesce({c['pinf']}, false) THEN double('Infinity')
          WHEN coalesce({c['ninf']}, false) THEN double('-Infinity')
          WHEN {c['n']} = 0 THEN CAST(NULL AS DOUBLE)
          WHEN {c['big']} > 0 THEN round({c['f']} / {c['n']} * 100, 0) / 100
          ELSE (CASE WHEN {c['s']} < 0 THEN -1 ELSE 1 END)
               * double(CAST(({twice} - {twice} % {by}) / {by} AS DECIMAL(28, 0)) * 0.01BD)
        END"""
    )


def cent_means(
    df: DataFrame,
    keys: Sequence[str],
    prices: dict[str, Column],
    extras: dict[str, Column] | None = None,
) -> DataFrame:
    """Group ``df`` by the ``keys`` columns; one exact cent mean per ``prices`` entry.

    ``prices`` maps an output name to the price expression averaged under it; ``extras``
    maps output names to further aggregate expressions (counts) kept as they are.
    """
    extras = extras or {}
    parts = [p for name, col in prices.items() for p in cent_mean_parts(col, name)]
    grouped = df.groupBy(*keys).agg(*parts, *[agg.alias(n) for n, agg in extras.items()])
    return grouped.select(
        *keys,
        *[cent_mean(name).alias(name) for name in prices],
        *extras,
    )


def usd_label(x: Column) -> Column:
    """Dollar label of a cent-valued double, as the dashboard prints it.

    ``$`` then the shortest decimal that reads back as the same double, with ``,``
    between groups of three integer digits and at least one digit after the point:
    67000.5 -> ``$67,000.5``, 42005.0 -> ``$42,005.0``, -5.25 -> ``$-5.25``. A cent value
    ``q / 100`` has at most two decimals in that shortest form, so the digits come from
    the whole number of cents. NaN and infinities print as ``$nan``, ``$inf``, ``$-inf``.
    """
    q = F.round(x * F.lit(100), 0).try_cast("decimal(38,0)")
    cents = F.abs(q)
    frac = (cents % F.lit(100)).cast("int")
    whole = ((cents - frac) / F.lit(100)).cast("decimal(38,0)")
    frac_text = F.when(frac % 10 == 0, (frac / 10).cast("int").cast("string")).otherwise(
        F.lpad(frac.cast("string"), 2, "0")
    )
    text = F.concat(
        F.lit("$"),
        F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
        F.format_number(whole, 0),
        F.lit("."),
        frac_text,
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("$nan"))
        .when(x == _inf(), F.lit("$inf"))
        .when(x == -_inf(), F.lit("$-inf"))
        .otherwise(text)
    )
