"""A quality classifier that learns from labels of whole documents which of their passages matter.

A document is a bag of passages. Each passage is encoded by the bytes and the kinds of neighbouring
characters in it. A learned layer turns that into a short vector, gated attention weighs the passages
of a document against each other, and the weighted mean gives the document's score. All weights are
learned together from the documents' labels; no passage has a label of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.encoding import text_slices
from quotelake.llm.order import kept

PASSAGE = 512  # bytes
# Kinds of bytes: lower-case, upper-case, digit, space, line end, punctuation within sentences, other signs, letters beyond ASCII.
_KINDS = 8
_KIND = np.full(256, 6, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[[32, 9]], _KIND[[10, 13]] = 0, 1, 2, 3, 4
_KIND[list(b".,;:!?'\"()-")], _KIND[128:] = 5, 7
SIZE = 128 + _KINDS * _KINDS


def encoded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All passages of ``texts`` as vectors, and the number of passages of each text; an empty text is one passage of zeros."""
    sizes = np.array([len(t) for t in texts], np.int64)
    many = np.maximum(1, -(-sizes // PASSAGE))
    data = np.frombuffer(b"".join(texts), np.uint8)
    first = np.cumsum(many) - many
    out = np.zeros((int(many.sum()), SIZE), np.float32)
    begin = np.cumsum(sizes) - sizes
    for low in range(0, len(data), 1 << 20):  # bounds the memory, whatever the texts' length
        part = data[low : low + (1 << 20) + 1]
        place = np.arange(low, low + len(part))
        text = np.searchsorted(begin, place, "right") - 1
        passage = first[text] + (place - begin[text]) // PASSAGE
        kind = _KIND[part]
        base, here = passage[0], min(len(part), 1 << 20)
        rows = int(passage[-1] - base) + 1
        plain = (passage[:here] - base) * SIZE + np.minimum(part[:here], 127)
        same = passage[1:] == passage[:-1]
        pairs = ((passage[1:] - base) * SIZE + 128 + kind[:-1] * _KINDS + kind[1:])[same]
        out[base : base + rows] += np.bincount(np.concatenate([plain, pairs]), minlength=rows * SIZE).reshape(rows, SIZE)
    # Square roots of shares: rare signs weigh more than by their number.
    return np.sqrt(out / np.maximum(1, out[:, :128].sum(axis=1, keepdims=True))), many


class Attention:
    """Gated attention over the passages of a document, trained on documents' labels."""

    def __init__(self, width: int = 24, gates: int = 12, seed: int = 0):
        draw = np.random.default_rng(seed)

        def some(rows: int, columns: int) -> np.ndarray:
            return (draw.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        self.mean, self.scale = np.zeros(SIZE, np.float32), np.ones(SIZE, np.float32)
        self.weights = {
            "encode": some(SIZE, width), "shift": np.zeros((1, width), np.float32), "look": some(width, gates),
            "gate": some(width, gates), "attend": some(gates, 1), "judge": some(width, 1), "bias": np.zeros((1, 1), np.float32),
        }

    def _forward(self, passages: np.ndarray, many: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(many) - many
        x = (passages - self.mean) * self.scale
        h = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (look * gate) @ w["attend"]
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), many, axis=0))
        share /= np.repeat(np.add.reduceat(share, first), many, axis=0)
        whole = np.add.reduceat(share * h, first)
        score = 1 / (1 + np.exp(-(whole @ w["judge"] + w["bias"])))
        return {"x": x, "h": h, "look": look, "gate": gate, "share": share, "whole": whole, "score": score}

    def scores(self, passages: np.ndarray, many: np.ndarray) -> np.ndarray:
        return self._forward(passages, many)["score"][:, 0].astype(float) if len(many) else np.zeros(0)

    def _gradients(self, passages: np.ndarray, many: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(passages, many)
        off = (f["score"] - labels[:, None]) * weight[:, None] / weight.sum()
        d_whole = np.repeat(off @ w["judge"].T, many, axis=0)
        d_share = (d_whole * f["h"]).sum(axis=1, keepdims=True)
        mean = np.add.reduceat(f["share"] * d_share, np.cumsum(many) - many)
        d_raw = f["share"] * (d_share - np.repeat(mean, many, axis=0))
        d_both = d_raw @ w["attend"].T
        d_look, d_gate = d_both * f["gate"] * (1 - f["look"] ** 2), d_both * f["look"] * f["gate"] * (1 - f["gate"])
        d_h = (f["share"] * d_whole + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ d_h, "shift": d_h.sum(axis=0, keepdims=True), "look": f["h"].T @ d_look, "gate": f["h"].T @ d_gate,
            "attend": (f["look"] * f["gate"]).T @ d_raw, "judge": f["whole"].T @ off, "bias": off.sum(axis=0, keepdims=True),
        }

    def train(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 600, batch: int = 128, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over random batches of documents; both labels weigh the same in total. Without both labels nothing is learned."""
        every = np.concatenate(bags) if bags else np.zeros((0, SIZE))
        ones = float(labels.sum())
        if not 0 < ones < len(labels):
            self.weights["judge"][:], self.weights["bias"][:] = 0, np.log((ones + 1) / (len(labels) - ones + 1))
            return
        self.mean, self.scale = every.mean(axis=0), 1 / (every.std(axis=0) + 0.02)
        weight = np.where(labels == 1, 0.5 / ones, 0.5 / (len(labels) - ones)).astype(np.float32)
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        draw = np.random.default_rng(seed)
        for step in range(1, steps + 1):
            some = draw.choice(len(bags), min(batch, len(bags)), replace=False)
            many = np.array([len(bags[i]) for i in some])
            found = self._gradients(np.concatenate([bags[i] for i in some]), many, labels[some].astype(np.float32), weight[some])
            slow = rate * min(1, 2 * (1 - step / (steps + 1)))
            for name, g in found.items():
                g = g + 1e-4 * self.weights[name]
                one, two = moment[name]
                one += 0.1 * (g - one)
                two += 0.001 * (g * g - two)
                self.weights[name] -= slow * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.999**step)) + 1e-8)


def fitted(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    documents: int = 8192, passages: int = 1 << 17, seed: int = 0,
) -> Attention:
    """A classifier trained on those ``docs`` for which ``labels`` has a ``label`` of 0 or 1 under their ``key``.

    The training sample is bounded: the first ``documents`` labelled rows in the order of a hash of their text, as far as they
    have no more than ``passages`` passages together. Null texts count as empty, null keys have no label, and equal rows count once. Without
    labels of both kinds every text gets the same score.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), whole.alias("text"), F.xxhash64(whole, F.lit(seed)).alias("order"))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    size = F.ceil(F.octet_length("text") / PASSAGE) + 1
    # Texts stay where they are: their hashes meet the labels, and the few chosen ones are sent back to them.
    order = ["order", "key", "label"]
    first = rows.select("key", "order", size.alias("size")).join(known, "key").distinct().sort(order).limit(documents)
    so_far = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    chosen = kept(first.withColumn("used", F.sum("size").over(so_far)).where(F.col("used") <= passages).select(order))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            found, many = encoded(rows["text"].cast(pa.binary()).to_pylist())
            bags = [b.astype("<f2").tobytes() for b in np.split(found, np.cumsum(many)[:-1])]
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in order), pa.array(bags, pa.binary())], [*order, "bag"])

    kind = rows.schema["key"].dataType.simpleString()
    texts = rows.join(F.broadcast(chosen), ["key", "order"]).select("text", *order)
    found = texts.mapInArrow(encode, f"order long, key {kind}, label int, bag binary").distinct().sort(order).collect()
    bags = [np.frombuffer(r["bag"], "<f2").reshape(-1, SIZE).astype(np.float32) for r in found]
    model = Attention(seed=seed)
    model.train(bags, np.array([r["label"] for r in found]), seed=seed)
    return model


def scored(docs: DataFrame, model: Attention, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``score``, from 0 to 1 and higher for label 1.

    Every passage of the whole text counts. A null text is scored like an empty one; repeated rows get equal scores; other columns are left out,
    and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            found = shared.value.scores(*encoded(rows["text"].cast(pa.binary()).to_pylist()))
            yield pa.RecordBatch.from_arrays([rows["key"], pa.array(found)], ["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)
