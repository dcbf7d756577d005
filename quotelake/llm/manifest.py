"""A Merkle manifest: one digest for a whole dataset, and for every row a witness that ties it to that digest.

Each group's rows are the leaves of a tree in which up to three neighbours are hashed to their
parent; the groups' roots are the leaves of one more such tree. Leaves are appended one after another. Every open subtree keeps
the witnesses of its leaves, and each sibling that is completed later extends them. Spark appends
the leaves of aligned blocks in parallel; the blocks' roots are then appended in the same way, level upon level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.order import kept, row_numbers, running_sum

ARITY = 3
# A witness is a list of steps: a sibling to the left or right, with its digest, or the way up to the parent.
_LEFT, _RIGHT, _UP = b"<", b">", b"^"
_SIZE = 32


def _parent(digests: list[bytes]) -> bytes:
    """SHA-256 of the digests' lowercase hex text."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def row_digest(*values: Column | str) -> Column:
    """SHA-256, as hex text, of the values in order: each its UTF-8 length, a colon and its text, or a dash for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Subtrees:
    """A tree that grows by appended nodes, with a witness for each of them as far as its siblings are known."""

    def __init__(self):
        self.witnesses: list[bytearray] = []
        self._open: list[list[tuple[bytes, int, int]]] = [[]]  # by level: digest, first and last leaf + 1

    def append(self, digest: bytes) -> None:
        self.witnesses.append(bytearray())
        self._add(0, (digest, len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, node: tuple[bytes, int, int]) -> None:
        if level == len(self._open):
            self._open.append([])
        run = self._open[level]
        self._extend(node, b"".join(_LEFT + other[0] for other in run))
        for other in run:
            self._extend(other, _RIGHT + node[0])
        run.append(node)
        if len(run) == ARITY:
            self._raise(level)

    def _extend(self, node: tuple[bytes, int, int], steps: bytes) -> None:
        for witness in self.witnesses[node[1] : node[2]]:
            witness += steps

    def _raise(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        parent = (_parent([n[0] for n in run]), run[0][1], run[-1][2])
        self._extend(parent, _UP)
        self._add(level + 1, parent)

    def close(self, height: int | None = None) -> bytes:
        """The root, at level ``height``, or where a single node remains."""
        level = 0
        while level < len(self._open) - 1 or (len(self._open[level]) > 1 if height is None else level < height):
            if self._open[level]:
                self._raise(level)
            level += 1
        return self._open[level][0][0]


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` with each one's ``witness`` up to its block's root, and that root, ``top``, in the block's first row."""
    size = ARITY**height

    def finished(rows: list[pa.RecordBatch], tree: Subtrees, first: int) -> pa.RecordBatch:
        # A group that fits one block ends where one node is left; later blocks are as high as the first.
        top = tree.close(height if first else None)
        whole = pa.concat_batches(rows)
        tops = pa.array([top] + [None] * (len(whole) - 1), pa.binary())
        witnesses = pa.array([bytes(w) for w in tree.witnesses], pa.binary())
        return pa.RecordBatch.from_arrays([*whole.columns, witnesses, tops], [*whole.schema.names, "witness", "top"])

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        tree, first = Subtrees(), 0
        for batch in batches:
            at = batch["at"].to_numpy()
            cuts = np.unique([0, *np.flatnonzero(at % size == 0), len(at)])
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if at[start] % size == 0:
                    if rows:
                        yield finished(rows, tree, first)
                    rows, tree, first = [], Subtrees(), int(at[start])
                rows.append(batch.slice(start, stop - start))
                for digest in rows[-1]["digest"].to_pylist():
                    tree.append(digest)
        if rows:
            yield finished(rows, tree, first)

    block = F.floor(F.col("at") / size).cast("long")
    dealt = nodes.withColumn("block", block).repartition("group", "block").sortWithinPartitions("group", "at")
    added = [T.StructField("witness", T.BinaryType()), T.StructField("top", T.BinaryType())]
    return kept(dealt.mapInArrow(climb, T.StructType([*dealt.schema.fields, *added])))


def _above(rows: DataFrame, height: int) -> DataFrame:
    """For each block of ``rows``: the witness of its root up to its group's root, and that root as ``top``."""
    roots = rows.where("top IS NOT NULL").select("group", F.col("block").alias("at"), F.col("top").alias("digest"))
    if not roots.agg(F.max("at")).first()[0]:
        return roots.select("group", F.col("at").alias("block"), F.lit(b"").alias("upper"), F.col("digest").alias("top"))
    climbed = _in_blocks(roots, height)
    return _joined(climbed, _above(climbed, height)).select(
        "group", F.col("at").alias("block"), F.col("witness").alias("upper"), "top"
    )


def _joined(rows: DataFrame, above: DataFrame) -> DataFrame:
    """``rows`` with their whole witnesses. A block has few rows, so no group makes a join key hot."""
    whole = rows.drop("top").join(above, ["group", "block"])
    return whole.withColumn("witness", F.concat("witness", "upper")).drop("upper", "block")


def witnessed(
    rows: DataFrame, leaf: str = "leaf", group: str = "source", keys: tuple[str, ...] = ("doc_id",),
    carried: tuple[str, ...] = (), height: int = 8,
) -> DataFrame:
    """One row per row of ``rows``: ``keys``, ``carried``, ``leaf``, ``subroot``, ``root`` and ``witness``.

    ``leaf`` holds each row's SHA-256 as hex text (see :func:`row_digest`). Leaves ascend by ``keys`` in each ``group`` and groups by
    name, bytewise; nulls come first in both. Rows with equal keys go by their leaves, so the root does not depend on how
    rows are partitioned. Other columns are left out; ``keys`` and ``carried`` may not bear the names of the new columns. An empty
    table gives no rows. A task holds 3 ** ``height`` leaves and their witnesses at a time.
    """
    given = [*keys, *carried]
    if clash := {"leaf", "subroot", "root", "witness"} & set(given):
        raise ValueError(f"rename these columns first: {sorted(clash)}")
    name = F.when(F.col(group).isNull(), "0").otherwise(F.concat(F.lit("1"), F.col(group)))
    # The given columns travel as one, so none of their names can meet those used here.
    leaves = rows.select(
        F.struct(*given).alias("row"), F.struct(*keys).alias("key"), F.unhex(leaf).alias("digest"), name.alias("group"),
        F.lit(1).cast("long").alias("one"),
    )
    placed = running_sum(leaves, "group", ["key", "digest"], "one", "at").drop("one", "key")
    climbed = _in_blocks(placed, height)
    blocks = _above(climbed, height)
    names = blocks.where("block = 0").select(F.col("group").alias("name"), F.col("top").alias("digest"), F.lit("").alias("group"))
    roots = _in_blocks(row_numbers(names, ["name"], "at"), height)
    tops = _joined(roots, _above(roots, height)).select(
        F.col("name").alias("group"), F.col("witness").alias("last"), F.col("top").alias("root")
    )
    # Groups are joined to their blocks, not to their rows.
    above = blocks.join(tops, "group").withColumn("upper", F.concat("upper", "last")).drop("last")
    text = {c: F.lower(F.hex(s)).alias(c) for c, s in (("leaf", "digest"), ("subroot", "top"), ("root", "root"))}
    return _joined(climbed, above).select("row.*", *text.values(), "witness")


def _steps(witness: bytes) -> Iterator[tuple[bytes, bytes]]:
    at = 0
    while at < len(witness):
        kind, size = witness[at : at + 1], 0 if witness[at : at + 1] == _UP else _SIZE
        yield kind, witness[at + 1 : at + 1 + size]
        at += 1 + size


def root_from(leaf: str, witness: bytes) -> str:
    """The root, as hex text, that ``leaf`` and the siblings in ``witness`` lead to."""
    node, left, right = bytes.fromhex(leaf), [], []
    for kind, digest in _steps(witness):
        if kind == _LEFT:
            left.append(digest)
        elif kind == _RIGHT:
            right.append(digest)
        else:
            node, left, right = _parent([*left, node, *right]), [], []
    return node.hex()


@F.pandas_udf(T.StringType())
def folded_root(leaf: pd.Series, witness: pd.Series) -> pd.Series:
    """The root that each leaf leads to: the dataset's own root only if the leaf is the one in the manifest."""
    return pd.Series([root_from(d, w) for d, w in zip(leaf, witness)], dtype=object)


@F.pandas_udf(T.StringType())
def proof_digest(witness: pd.Series) -> pd.Series:
    """SHA-256 over the hex text of each witness's siblings, from the leaf up and from left to right."""
    return pd.Series([_parent([d for _, d in _steps(w)]).hex() for w in witness], dtype=object)
