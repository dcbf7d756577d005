"""Near-equal embedding vectors, found by comparing neighbours in several sorted orders.

Each pass gives a vector a string of random hashes, one bit for the side of a random plane it lies on, and sorts
all vectors by it. Near vectors share long prefixes, so they end up close together. The order is cut into
blocks, and each is compared with itself and the next one. Where vectors still link with those a whole block away, a
large group lies there, and all blocks that it spans are compared with each other. The more blocks there are, the likelier
a pass parts two near vectors, so the number of passes follows from the number of rows.

Copies of one vector are folded into one row first, and a pair that meets in several passes counts once. Links are counted where
they are found; what leaves a pair of blocks is a number and one link per vector, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.graph import components
from quotelake.llm.order import kept, row_numbers

_BITS = 48
_FOUND = "node long, links long, other long, pass int, block long"


def _usable(vector: str):
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest row that each row reaches, after the links ``a``-``b`` are added."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while ((up := root[root]) != root).any():
            root = up
    return root


def passes_for(rows: int, block: int, least: float, missed: float) -> int:
    """Sorted orders after which a pair with a cosine of ``least`` has stayed apart with a chance of ``missed`` at most."""
    together = (1 - math.acos(least) / math.pi) ** max(0.0, math.log2(max(rows, 1) / block))
    return 1 if together == 1 else math.ceil(math.log(missed) / math.log1p(-together))


def _hashes(passes: int, seed: int):
    @F.pandas_udf("array<long>")
    def hashes(values: pd.Series) -> pd.Series:
        out, sizes = np.empty((len(values), passes), np.int64), values.map(len).to_numpy()
        for size in np.unique(sizes):
            planes = np.random.default_rng([seed, size]).standard_normal((size, passes * _BITS))
            sides = _unit(values[sizes == size]) @ planes > 0
            out[sizes == size] = sides.reshape(-1, passes, _BITS) @ (1 << np.arange(_BITS - 1, -1, -1))
        return pd.Series(list(out))

    return hashes


def _unit(values: pd.Series) -> np.ndarray:
    unit = np.stack(values.to_list()).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def _comparison(least: float, window: int, far: bool):
    """Compares the vectors of block ``low`` with those of ``high`` and, unless ``far``, with each other."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place", ignore_index=True)
        turn, low = int(group["pass"].iloc[0]), int(group["low"].iloc[0])
        node, copies, size = (group[c].to_numpy(np.int64) for c in ("node", "copies", "size"))
        blocks, first = np.stack(group["blocks"].to_list()), (group["block"] == low).to_numpy()
        runs = np.stack(group["runs"].to_list()) if far else None
        links, root, goes_on = np.zeros(len(group), np.int64), np.arange(len(group)), False
        for kind in np.unique(size):
            left, right = np.flatnonzero(first & (size == kind)), np.flatnonzero((size == kind) & ~(first & far))
            members = np.flatnonzero(size == kind)
            exact = np.zeros((len(group), kind))
            exact[members] = _unit(group["vector"].iloc[members])
            single = exact.astype(np.float32)
            # More than rounding to single precision can change a product.
            doubt = (kind + 8) * 2.0**-23
            for start in range(0, len(left), window):
                some = left[start : start + window]
                cosine = single[some] @ single[right].T
                a, b = np.nonzero(cosine >= least - doubt)
                close = np.flatnonzero(cosine[a, b] < least + doubt)
                a, b = some[a], right[b]
                ok = (a < b) & (node[a] != node[b])
                for part in np.array_split(close, len(close) // 100_000 + 1):
                    ok[part] &= np.einsum("ij,ij->i", exact[a[part]], exact[b[part]]) >= least
                a, b = a[ok], b[ok]
                goes_on |= bool((b - a == first.sum()).any())
                new = np.ones(len(a), bool)
                for other in range(blocks.shape[1] if far else turn):
                    new &= np.abs(blocks[a, other] - blocks[b, other]) > 1
                    if far and other < turn:
                        new &= runs[a, other] != runs[b, other]
                a, b = a[new], b[new]
                links += np.bincount(a, copies[b], len(links)).astype(np.int64) + np.bincount(b, copies[a], len(links)).astype(np.int64)
                root = _join(root, a, b)
        some = np.flatnonzero(links)
        out = pd.DataFrame({"node": node[some], "links": links[some], "other": node[root[some]]}, dtype="Int64")
        if goes_on and not far:  # a row without a node names a block whose links reach across the whole next one
            out = pd.concat([out, pd.DataFrame({"pass": [turn], "block": [low]}, dtype="Int64")])
        return out.reindex(columns=["node", "links", "other", "pass", "block"]).astype("Int64")

    return compare


def linked(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95, block: int = 4096, window: int = 256,
    missed: float = 0.01, seed: int = 0,
) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts other vectors found with a cosine of ``least`` or more, in double precision; ``component_id`` is the smallest
    key reachable over links, and ``kept`` marks that one. A vector that is null, empty, zero or holds null or non-finite
    numbers links with nothing, nor do vectors of different lengths. Rows with a null key are left as they are:
    no links, a null component, and kept. Rows that share a key count as one node. Equal vectors are always found, other
    pairs with a chance of about 1 - ``missed`` at the limit and more above it. A task holds two blocks of ``block``
    vectors and compares ``window`` of them at a time.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    good = rows.where(F.col("id").isNotNull() & _usable("vector"))
    folded = good.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    distinct = kept(folded.withColumn("row", F.monotonically_increasing_id()).withColumn("size", F.size("vector")))
    count = distinct.count()
    hashes = _hashes(passes_for(count, block, least, missed), seed)
    hashed = distinct.select("row", "size", F.posexplode(hashes("vector")).alias("pass", "hash"))
    # Every pass holds every row once, so a row's place in its pass follows from its place among all.
    placed = row_numbers(hashed, ["pass", "size", "hash", "row"], "place").select(
        "row", "pass", (F.col("place") - F.col("pass") * F.lit(count)).alias("place")
    ).withColumn("block", F.floor(F.col("place") / block))

    def met(places: DataFrame, others, far: bool) -> DataFrame:
        """Links between each row of ``places`` and the blocks that ``others`` lists for it."""
        ordered = places.join(distinct, "row").withColumn("with", F.explode(F.filter(others, lambda b: b >= 0)))
        cells = ordered.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")).drop("with", "row")
        return kept(cells.groupBy("pass", "low", "high").applyInPandas(_comparison(least, window, far), _FOUND))

    def by_pass(places: DataFrame, value: str, name: str) -> DataFrame:
        """``name``: each row's ``value`` in every pass, in their order."""
        pairs = F.array_sort(F.collect_list(F.struct("pass", value)))
        return places.groupBy("row").agg(F.transform(pairs, lambda p: p[value]).alias(name))

    blocks = by_pass(placed, "block", "blocks")
    near = met(placed.join(blocks, "row"), F.array(F.col("block") - 1, F.col("block") + 1), False)
    found = near.where("node IS NOT NULL")
    if not (on := near.where("node IS NULL").select("pass", "block")).isEmpty():
        # Blocks that lead on to each other form a run. One row per block, so the window stays small.
        order = Window.partitionBy("pass").orderBy("block")
        chained = on.withColumn("chain", F.col("block") - F.row_number().over(order))
        runs = chained.groupBy("pass", "chain").agg(F.min("block").alias("run"), (F.max("block") + 1).alias("end"))
        spans = runs.select("pass", "run", "end", F.explode(F.sequence("run", "end")).alias("block"))
        # Two runs never share a block: the block after a run's last one leads nowhere.
        spread = kept(placed.join(spans, ["pass", "block"], "left").withColumn("run", F.coalesce("run", -1 - F.col("place"))))
        inside = spread.where("end - run > 1").join(blocks, "row").join(by_pass(spread, "run", "runs"), "row")
        apart = F.filter(F.sequence("run", "end"), lambda other: F.abs(other - F.col("block")) > 1)
        found = found.union(met(inside, apart, True))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    owners = good.join(distinct.select("vector", "node", "copies"), "vector").groupBy("id").agg(
        F.min("node").alias("node"), F.max("copies").alias("copies")
    )
    joined = owners.join(links, "node", "left").join(components(found.select("node", "other")), "node", "left")
    known = joined.select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.select("id").join(known, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
