"""Global order over a whole table, without ever holding it in one task.

Each helper sorts a narrow table over all partitions, keeps it as a checkpoint (so that
later steps see the same order even after executors are lost) and then combines one
small summary per partition. A hot key is split over partitions, as ties are dealt by
the remaining sort columns and each row's place in its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import work_root

_PART, _AT, _TIE = "__part", "__at", "__tie"


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def _sorted(df: DataFrame, keys: list[str]) -> DataFrame:
    placed = df.withColumn(_TIE, F.monotonically_increasing_id()).sort(*keys, _TIE)
    at = placed.drop(_TIE).withColumn(_AT, F.monotonically_increasing_id())
    return kept(at.withColumn(_PART, F.shiftright(_AT, 33)))


def _before(order: str, partition: list[str] = []) -> Window:
    window = Window.partitionBy(*partition).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def row_numbers(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df`` with column ``name``: each row's number from 0 in the order of ``keys``."""
    rows = _sorted(df, keys)
    sizes = rows.groupBy(_PART).agg(F.count("*").alias("__n"))
    # One row per partition, so neither the window nor the broadcast grows with the rows.
    starts = sizes.select(_PART, F.coalesce(F.sum("__n").over(_before(_PART)), F.lit(0)).alias("__start"))
    number = F.col("__start") + F.col(_AT).bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(starts), _PART).withColumn(name, number).drop(_PART, _AT, "__start")


def running_sum(df: DataFrame, group: str, keys: list[str], value: str, name: str) -> DataFrame:
    """``df`` with column ``name``: the sum of ``value`` over the rows before each one in its ``group``.

    ``group`` and ``value`` hold no nulls. A group may span any number of partitions.
    """
    rows = _sorted(df, [group, *keys])
    local = F.sum(value).over(_before(_AT, [_PART, group]))
    sums = rows.groupBy(_PART, group).agg(F.sum(value).alias("__sum"))
    starts = sums.select(_PART, group, F.sum("__sum").over(_before(_PART, [group])).alias("__start"))
    total = F.coalesce("__local", F.lit(0)) + F.coalesce("__start", F.lit(0))
    summed = rows.withColumn("__local", local).join(starts, [_PART, group])
    return summed.withColumn(name, total).drop(_PART, _AT, "__start", "__local")


def carried(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``df`` with column ``name``: the last ``value`` that is not null, up to each row in the order of ``keys``."""
    rows = _sorted(df, keys)
    seen: Column = F.col(value).isNotNull()
    ends = rows.groupBy(_PART).agg(F.max_by(value, F.when(seen, F.col(_AT))).alias("__end"))
    starts = ends.select(_PART, F.last("__end", True).over(_before(_PART)).alias("__start"))
    upto = Window.partitionBy(_PART).orderBy(_AT)
    local = rows.withColumn("__local", F.last(value, True).over(upto))
    return local.join(starts, _PART).withColumn(name, F.coalesce("__local", "__start")).drop(
        _PART, _AT, "__start", "__local"
    )
