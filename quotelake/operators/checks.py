"""Tests of a table's columns, counted in one scan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _result(table: str, column: str, test: str, failing: Column) -> Column:
    named = {"table_name": F.lit(table), "column_name": F.lit(column), "test": F.lit(test), "failing_rows": failing}
    return F.struct(*(value.alias(name) for name, value in named.items()))


def failing_rows(df: DataFrame, table: str, unique: Sequence[str] = ()) -> DataFrame:
    """One row per test of ``df``: ``table_name``, ``column_name``, ``test`` and ``failing_rows``.

    ``not_null`` is tested on every column. ``positive`` is tested on columns of doubles and failed by zero, negative,
    infinite and NaN values, but not by nulls. ``unique`` is failed by every row whose value, nulls aside, occurs more than once.
    """
    doubles = [f.name for f in df.schema if isinstance(f.dataType, DoubleType)]
    tests = [_result(table, c, "not_null", F.count_if(F.col(c).isNull())) for c in df.columns]
    tests += [_result(table, c, "positive", F.count_if(~((F.col(c) > 0) & (F.col(c) < float("inf"))))) for c in doubles]
    found = [df.agg(F.array(*tests).alias("tests")).select(F.inline("tests"))]
    for c in unique:
        repeated = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("n")).where("n > 1")
        count = repeated.agg(_result(table, c, "unique", F.coalesce(F.sum("n"), F.lit(0))).alias("test"))
        found.append(count.select("test.*"))
    return reduce(DataFrame.union, found)
