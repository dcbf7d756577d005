"""Gold that outlives its Bronze rows: hourly sums are stored, and each load is added to them once.

A mean can't be revised by a late tick, but the sums behind it can. With the sums stored, old Bronze days can be removed: ticks that
arrive later for a removed hour still revise it exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.money import cent_mean, cent_mean_parts, merge_cent_parts
from quotelake.functions.timefn import epoch_hour, ntz_to_epoch
from quotelake.operators.layers import silver
from quotelake.plans.warehouse import save_gold
from quotelake.sources.daily import DailyLake, is_counted
from quotelake.sources.state import State
from quotelake.spec import ASSETS, GOLD_COLUMNS

_TICKS = GOLD_COLUMNS[-1]


def hourly_sums(bronze: DataFrame) -> DataFrame:
    """Per hour the sums and counts that its Gold row is made of."""
    hour = epoch_hour(ntz_to_epoch(F.col("extracted_at"))).alias("trend_hour")
    parts = [p for a in ASSETS for p in cent_mean_parts(F.col(f"{a}_usd"), a)]
    return silver(bronze).groupBy(hour).agg(*parts, F.count(F.lit(1)).alias(_TICKS))


def _merged(sums: DataFrame) -> DataFrame:
    parts = [p for a in ASSETS for p in merge_cent_parts(a)]
    return sums.groupBy("trend_hour").agg(*parts, F.sum(_TICKS).alias(_TICKS))


class GoldSums:
    """The stored hourly sums in folder ``root``, with the last load of each source that they hold."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self._root = spark, root.rstrip("/")
        self._state = State(spark, f"{self._root}/state")

    def counted(self) -> dict[str, int]:
        """The last load of each source that the sums hold."""
        return self._state.read()[1].get("counted", {})

    def add_new_loads(self, lake: DailyLake) -> dict[str, int]:
        """Add every load of ``lake`` that the sums lack; returns what they then hold.

        Sums and ledger are replaced together, so a run that breaks off, or is repeated, counts nothing twice.
        """
        while True:
            _, before = self._state.read()
            live, counted = lake.live(), before.get("counted", {})
            if all(counted.get(source, -1) >= last for source, last in live["loads"].items()):
                return counted
            new = hourly_sums(lake.read(folders=[f for f in live["folders"] if not is_counted(f, counted)]))
            if "folder" in before:
                new = self.spark.read.parquet(f"{self._root}/{before['folder']}").unionByName(new)
            after = {"counted": counted | live["loads"], "folder": f"sums-{uuid.uuid4().hex}"}
            _merged(new).write.parquet(f"{self._root}/{after['folder']}")
            if self._state.change(lambda now: after if now == before else None) == after:
                return after["counted"]

    def gold(self) -> DataFrame:
        """The Gold table of all loads counted so far."""
        _, state = self._state.read()
        if "folder" not in state:
            raise FileNotFoundError(f"no sums under {self._root}")
        means = [cent_mean(a).alias(f"avg_{a}_price") for a in ASSETS]
        return self.spark.read.parquet(f"{self._root}/{state['folder']}").select("trend_hour", *means, _TICKS)


def trim(lake: DailyLake, sums: GoldSums, keep_from: str) -> list[str]:
    """Remove the Bronze days before ``keep_from`` once the sums hold all of their loads.

    Returns the paths of files that are out of the lake but left for the storage's expiry rules.
    """
    return lake.remove_before(keep_from, sums.add_new_loads(lake))


def refresh(lake: DailyLake, sums: GoldSums, gold_root: str) -> str:
    """Bring the stored Gold table up to date with all loads of ``lake``; returns its new folder."""
    sums.add_new_loads(lake)
    return save_gold(sums.spark, sums.gold(), gold_root)
