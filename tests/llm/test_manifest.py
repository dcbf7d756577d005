"""Merkle manifests against a tree built plainly, on invented rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quotelake.llm import manifest


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(leaves):
    """The root over ``leaves``, and each leaf's siblings by level: (those to the left, those to the right)."""
    nodes, below, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        nodes, below = [_hash(*(nodes[i] for i in run)) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], siblings


def _plain(rows):
    """Per row: leaf, subroot, root and the hash of its proof."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _hash(*map(_field, row))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = _tree([trees[g][0] for g in names])
    out = []
    for name, top in zip(names, above):
        for (has, key, leaf), own in zip(sorted(groups[name]), trees[name][1]):
            proof = _hash(*(d for left, right in own + top for d in left + right))
            out.append((key if has else None, name, leaf, trees[name][0], root, proof))
    return out


def _rows():
    draw = random.Random(2)
    rows = [(i, "hot" if i % 2 else draw.choice(["a", "é", "", None]), draw.choice([None, "", f"text\n{i}"])) for i in range(400)]
    return rows + [(None, "hot", "x"), (7, "hot", "again"), (7, "hot", "again"), (900, "alone", None)]


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, height):
    docs = spark.createDataFrame(_rows(), "doc_id long, source string, text string").repartition(5)
    leaves = docs.select("*", manifest.row_digest(*docs.columns).alias("leaf"), F.lit(1).alias("at"), F.lit(2).alias("group"))
    found = manifest.witnessed(leaves, carried=("source", "at", "group"), height=height)
    proofs = found.select("doc_id", "source", "leaf", "subroot", "root", manifest.proof_digest("witness"))
    assert _sorted(proofs.collect()) == _sorted(_plain(_rows()))
    assert found.where(manifest.folded_root("leaf", "witness") != F.col("root")).count() == 0
    assert found.where(manifest.folded_root(F.sha2("leaf", 256), "witness") == F.col("root")).count() == 0


def test_few_rows(spark):
    def run(rows):
        docs = spark.createDataFrame(rows, "doc_id long, source string, leaf string")
        return manifest.witnessed(docs).collect()

    assert run([]) == []
    leaf = _hash("x")
    (row,) = run([(1, None, leaf)])
    assert row["subroot"] == row["root"] == leaf and row["witness"] == b""


def test_clashing_names(spark):
    with pytest.raises(ValueError):
        manifest.witnessed(spark.createDataFrame([], "root long, source string, leaf string"), keys=("root",))
