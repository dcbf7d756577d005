"""Mixing sources to target weights, from quotas that are exact before any row is drawn.

Each source's documents are put in a pseudo-random order and cut into blocks of about equal word
counts. A source's target gives its block quota. A splitting tree deals all quotas
to the output shards: each node sends half of its blocks to either side, by a
multivariate hypergeometric draw, which is what dealing a shuffled deck would give. Shards
then hold disjoint runs of permuted blocks and shuffle them locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.order import kept, running_sum

WEIGHTS = (5.0, 2.0, 1.0)
COPIES = 2
_WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[float], share: float, most: float = COPIES) -> list[float]:
    """Split ``share`` of all ``sizes`` by ``weights``, at most ``most`` times each size.

    What a source cannot take is shared anew among the others by weight, until none is above its bound.
    """
    total, full = share * sum(sizes), set()
    while True:
        rest = total - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        out = [most * s if i in full else rest * weights[i] / weight for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in full and out[i] > most * s}
        if not above:
            return out
        full |= above


def split_quotas(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Deal each source's blocks to ``shards``: a row per shard and a column per source.

    Shards get equal numbers of blocks, give or take one. The same arguments give the same deal.
    """
    draw = np.random.default_rng(seed)

    def deal(blocks: np.ndarray, to: int) -> list[np.ndarray]:
        if to == 1:
            return [blocks]
        half = to // 2
        left, wanted, behind = np.zeros_like(blocks), int(blocks.sum()) * half // to, int(blocks.sum())
        for i, n in enumerate(blocks):
            behind -= int(n)
            left[i] = draw.hypergeometric(int(n), behind, wanted) if wanted else 0
            wanted -= int(left[i])
        return deal(left, half) + deal(blocks - left, to - half)

    return np.array(deal(np.array(quotas, np.int64), shards))


def mixed(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5, shards: int | None = None, shard_words: int = 1 << 23, block_words: int = 32_768, seed: int = 0,
) -> DataFrame:
    """One row per document: ``key``, ``size`` (words), its source's size and target, and its ``draws``.

    ``draws`` is an array of (shard, position), one for each time the document is taken: never,
    once or twice. Unless ``shards`` is given, a shard gets about ``shard_words`` words. Positions are pseudo-random; sorting a shard by them shuffles it.
    ``weights`` go to the sources in code point order, null last, and repeat. A source's taken words differ from its target by half
    a document at most. Reruns agree, however the rows are partitioned; rows that are equal in key
    and size are interchangeable. A document without words has size 0; an empty table gives no rows.
    Totals of sources are gathered on Spark's driver, one row per source.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")
    group = F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source)))
    rows = kept(docs.select(F.col(key).alias("key"), group.alias("group"), words.alias("size")))
    totals = sorted(rows.groupBy("group").agg(F.sum("size")).collect())
    spark, names, sizes = docs.sparkSession, [t[0] for t in totals], [t[1] for t in totals]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share) if sum(sizes) else [0.0] * len(sizes)
    quotas = [int(-(-goal // block_words)) for goal in goals]
    shards = shards or int(sum(goals) // shard_words) + 1
    if sum(quotas) > 10**9:
        raise ValueError("more than 1e9 blocks to deal; use a larger block_words")
    # ends[s][i]: the first block of source i that shard s does not get.
    ends = split_quotas(quotas, shards, seed).cumsum(axis=0)
    plan = spark.createDataFrame(
        [(n, s, float(g), ends[:, i].tolist()) for i, (n, s, g) in enumerate(zip(names, sizes, goals))],
        "group string, source_size long, target double, ends array<long>",
    )
    shuffled = rows.withColumn("order", F.xxhash64(F.lit(seed), "key", "size"))
    placed = running_sum(shuffled, "group", ["order", "key", "size"], "size", "before").join(F.broadcast(plan), "group")

    def draw(copy: int):
        start = F.col("before") + copy * F.col("source_size")
        block = F.floor(start / block_words)
        shard = F.least(F.size(F.filter("ends", lambda end: end <= block)), F.lit(shards - 1))
        position = F.xxhash64(F.lit(seed + 1), "key", F.lit(copy))
        return F.when(
            start + F.col("size") / 2 <= F.col("target"), F.struct(shard.alias("shard"), position.alias("position"))
        )

    draws = F.array_compact(F.array(*(draw(c) for c in range(COPIES))))
    return placed.select(F.col("key").alias(key), "size", "source_size", "target", draws.alias("draws"))


def drawn(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them: each partition is the shard of its number, shuffled.

    Rows whose key is null or missing from ``mix`` are left out; rows that share a key share its draws.
    """
    draws = kept(mix.dropDuplicates([key]).select(key, F.explode("draws").alias("__draw")))
    shards = (draws.agg(F.max("__draw.shard")).first()[0] or 0) + 1
    dealt = docs.join(draws, key).repartitionById(shards, F.col("__draw.shard").cast("int"))
    return dealt.sortWithinPartitions("__draw.position").select(docs.columns)
