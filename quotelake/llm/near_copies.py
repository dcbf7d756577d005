"""Near copies of documents, by order MinHash and a banded alignment.

A text's shingles are its runs of five words, each labelled with how often it has occurred
before. For every band a seeded hash picks the text's three smallest shingles and hashes them in the order
in which they stand in the text. Texts with small edits between them share some of these keys;
texts that merely share words in another order do not. Documents with a key in common are
compared with two of the key's documents, the first and last in a random order of its own, which joins most
classes with few pairs. Where a key still has documents of several classes, all of them are compared across
classes; counts of shingles by hash first rule out pairs that differ too much. A pair counts if an alignment of both
shingle sequences shows a similarity of 0.8.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.encoding import text_slices
from quotelake.llm.graph import components
from quotelake.llm.order import kept

SHINGLE, SIMILARITY = 5, 0.8
BANDS, PICKED = 12, 3
# Of a long text only the smallest hashes are sorted: about this many, of which PICKED count.
_SORTED = 32
# Cells of a text's profile, and the most documents of a key that are compared with as many others at a time.
_CELLS, _BLOCK = 256, 2048
READ = "id long, digest binary, keys array<long>, shingles long, profile binary"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _shingles(words: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingle hashes of all texts, and the text of each. A shorter text is one shingle."""
    reach = np.minimum(SHINGLE, sizes)[text]
    ends = np.cumsum(sizes)[text]
    at = np.flatnonzero(np.arange(len(words)) + reach <= ends)
    shingle = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        inside = i < reach[at]
        shingle[inside] = _mixed(shingle[inside] * _MIX + words[at[inside] + i])
    label = pd.DataFrame({"t": text[at], "s": shingle}).groupby(["t", "s"], sort=False).cumcount().to_numpy()
    return _mixed(shingle + label.astype(np.uint64) * _MIX), text[at]


def _sketches(shingle: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """One key per text and band; texts without words get none that matter."""
    counts = np.bincount(text, minlength=texts)
    limit = np.minimum(_SORTED / np.maximum(counts, 1), 1.0)[text]
    keys = np.zeros((texts, BANDS), np.uint64)
    for band in range(BANDS):
        hashed = _mixed(shingle ^ _mixed(np.array([band + 1], np.uint64) * _MIX))
        low = np.flatnonzero(hashed * 2.0**-64 <= limit)
        low = low[np.lexsort((hashed[low], text[low]))]
        owner = text[low]
        rank = np.arange(len(low)) - np.searchsorted(owner, owner)
        picked = np.sort(low[rank < PICKED])  # back in text order
        owner = text[picked]
        rank = np.arange(len(picked)) - np.searchsorted(owner, owner)
        key = np.full(texts, band + 1, np.uint64)
        for i in range(PICKED):
            here = picked[rank == i]
            key[text[here]] = _mixed(key[text[here]] * _MIX + shingle[here])
        keys[:, band] = key
    return keys.astype(np.int64)


def _profiles(shingle: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Each text's number of shingles by their first eight bits. Two profiles differ by no more than their texts' shingles do."""
    cells = np.bincount(text * _CELLS + (shingle >> np.uint64(56)).astype(np.int64), minlength=texts * _CELLS)
    return np.minimum(cells, 255).astype(np.uint8).reshape(texts, _CELLS)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches, "text"):
        lists = pc.ascii_split_whitespace(pc.utf8_lower(pc.utf8_trim_whitespace(pc.fill_null(rows["text"], ""))))
        coded = lists.flatten().dictionary_encode()
        hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        sizes = pc.list_value_length(lists).to_numpy()
        words = hashes[coded.indices.to_numpy()]
        shingle, text = _shingles(words, np.repeat(np.arange(len(rows)), sizes), sizes)
        keys = _sketches(shingle, text, len(rows))
        digests = [hashlib.md5(" ".join(w).encode()).digest() for w in lists.to_pylist()]
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS)
        profiles = pa.array([p.tobytes() for p in _profiles(shingle, text, len(rows))], pa.binary())
        shingles = pa.array(np.bincount(text, minlength=len(rows)))
        yield pa.RecordBatch.from_arrays(
            [rows["id"], pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel())), shingles, profiles],
            ["id", "digest", "keys", "shingles", "profile"],
        )


def similarity(a: str, b: str) -> float:
    """Shingles that two texts share in the same order, as a part of all their shingles; 0 if under 0.8.

    Shared shingles are aligned row by row. The alignment keeps to a band that holds every
    path of similarity 0.8 or more, so the limit is exact.
    """
    split = [a.lower().split(), b.lower().split()]
    left, right = ([tuple(w[i : i + SHINGLE]) for i in range(max(1, len(w) - SHINGLE + 1))] for w in split)
    total, common = len(left) + len(right), Counter(left) & Counter(right)
    shared = common.total()
    if shared < SIMILARITY * (total - shared):
        return 0.0
    code = {s: i for i, s in enumerate(common)}
    x, y = (np.array([code.get(s, none) for s in side]) for side, none in ((left, -1), (right, -2)))
    if np.array_equal(x[x >= 0], y[y >= 0]):
        aligned = shared
    else:
        aligned = _aligned(x, y, int((1 - SIMILARITY) / (1 + SIMILARITY) * total) + 1)
    found = aligned / (total - aligned)
    return found if found >= SIMILARITY else 0.0


def _aligned(x: np.ndarray, y: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence that strays at most ``band`` from the diagonal."""
    padded = np.full(len(y) + 2 * band + len(x) + 2, -3)
    padded[band + 1 : band + 1 + len(y)] = y
    best = np.zeros(2 * band + 2, np.int64)  # cell k of row i stands for column i + k - band
    for i, value in enumerate(x):
        match = best[:-1] + (padded[i + 1 : i + 2 * band + 2] == value)
        best[:-1] = np.maximum.accumulate(np.maximum(match, best[1:]))
        best[-1] = 0
    return int(best.max())


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch["text_a"], batch["text_b"])
        near = [similarity(a.as_py() or "", b.as_py() or "") > 0 for a, b in texts]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _near(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose texts are near copies."""
    both = pairs.join(rows.toDF("a", "text_a"), "a").join(rows.toDF("b", "text_b"), "b")
    return both.mapInArrow(_verify, "a long, b long")


def _possible(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs of different classes within each unit that can have a similarity of 0.8, at the first key they share."""
    group = group.sort_values("unit", ignore_index=True)
    node, unit, key, kind, part, other, size = (
        group[c].to_numpy() for c in ("id", "unit", "key", "class", "part", "other", "shingles")
    )
    keys = np.stack(group["keys"].to_list())
    profile = np.frombuffer(b"".join(group["profile"]), np.uint8).reshape(-1, _CELLS)
    a, b = [], []
    for i, start in enumerate(np.searchsorted(unit, unit)):
        before = slice(start, i)
        # At 0.8, the shingles that only one text has are a ninth of both texts' shingles at most.
        spare = (size[before] + size[i]) // 9
        at = np.flatnonzero((kind[before] != kind[i]) & (part[before] == other[i]) & (np.abs(size[before] - size[i]) <= spare))
        at = at[keys[start + at, (keys[start + at] == keys[i]).argmax(axis=1)] == key[i]]
        if len(at):
            x, y = profile[start + at], profile[i]
            at = at[(np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.int64) <= spare[at]]
            a.append(np.full(len(at), node[i]))
            b.append(node[start + at])
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (a, b))
    return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def _across(firsts: DataFrame, keyed: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs that share a key, can be near copies and are in different classes by the links ``near``.

    A large group is dealt to blocks, and each pair of blocks is a unit of work of its own.
    """
    found = components(near).toDF("id", "component")
    placed = keyed.join(found, "id", "left").select("id", "key", F.coalesce("component", "id").alias("class"))
    groups = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    # The two ends of a group of three have been compared with all of it.
    mixed = groups.where("n > 3 AND low < high").select("key", F.ceil(F.col("n") / _BLOCK).cast("long").alias("parts"))
    members = kept(placed.join(mixed, "key"))
    buckets = (members.agg(F.sum("parts")).first()[0] or 0) // (2 * _BLOCK) + 1
    dealt = members.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    )
    unit = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    sketches = firsts.select(F.col("first").alias("id"), "keys", "shingles", "profile").dropDuplicates(["id"])
    units = dealt.join(sketches, "id").withColumn("unit", unit).withColumn("bucket", F.pmod("unit", F.lit(buckets)))
    return units.groupBy("bucket").applyInPandas(_possible, "a long, b long")


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``class_id`` of every document: the smallest key among its near copies, itself included.

    Letter case and white space do not count. Texts of under five words are alike only if all their words are, so
    null, empty and blank texts form one class. Rows that share a key are one document and give one
    row; rows with a null key are left out. Keys are whole numbers; an empty table gives no rows.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    read = kept(rows.mapInArrow(_read, READ))
    # Copies of one text are one member of their groups.
    firsts = read.groupBy("digest").agg(F.min("id").alias("first"), *(F.first(c).alias(c) for c in ("keys", "shingles", "profile")))
    keyed = firsts.select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    order = F.struct(F.xxhash64("id", "key").alias("order"), "id")
    groups = keyed.groupBy("key").agg(F.min(order)["id"].alias("low"), F.max(order)["id"].alias("high")).where("low != high")
    ends = keyed.join(groups, "key").select("id", F.explode(F.array("low", "high")).alias("end")).where("id != end")
    pairs = kept(ends.select(F.greatest("id", "end").alias("a"), F.least("id", "end").alias("b")).distinct())
    near = kept(_near(pairs, rows))
    more = kept(_across(firsts, keyed, near).subtract(pairs))
    if not more.isEmpty():
        near = near.union(_near(more, rows))
    same = read.join(firsts.select("digest", "first"), "digest").select("id", "first")
    found = components(near.union(same.where("id != first")))
    ids = read.select("id").distinct()
    return ids.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(key), F.coalesce("component", "id").alias("class_id")
    )


def distinct_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, but only one document of each class: that with the smallest key.

    Rows with a null key stay.
    """
    copies = classes(docs, key, text).where(F.col(key) != F.col("class_id")).select(key)
    # One plan for any number of copies, so its cost follows the input.
    return docs.join(copies.hint("merge"), key, "left_anti").select(docs.columns)
