"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.order import kept


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node but the smallest of each.

    ``links`` has two columns of numbers. Each round hangs a node's larger neighbours, then
    its smaller ones, under the smallest node near it; this ends when all hang under
    one, after about as many rounds as the number of nodes has digits in base two, or fewer. Each round is stored, so
    its plan stays short and survives lost executors.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = kept(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct())
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = state
        least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "low")
        # A node without a smaller neighbour is the smallest near it.
        large = edges.join(least, "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = kept(small.where("high > low").union(least).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
