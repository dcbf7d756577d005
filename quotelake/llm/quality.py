"""Quality rules: plain text statistics, and how much a text resembles trusted documents.

Words and word pairs are hashed to a fixed number of features. Two multinomial models are
counted over all documents: one of trusted documents, one of the whole corpus. A text's
score is the mean log-likelihood ratio of its features under the two, so long texts do not
weigh more. Every text is judged by the same threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.encoding import text_slices

FEATURES = 1 << 15
# Ordinary text scores about 0; markup, lists of fragments and shouting lie below this.
THRESHOLD = -0.09
# Trusted counts start from this many per feature, dealt as the corpus has them, so rare features say little.
_PRIOR = 10
_WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _Words:
    """The words of a batch of texts as integer codes, with each word's text."""

    def __init__(self, texts: pa.Array):
        self.texts, self.size = pc.fill_null(texts, ""), len(texts)
        lists = pc.ascii_split_whitespace(self.texts)
        coded = lists.flatten().dictionary_encode()
        codes, self.words = coded.indices.to_numpy(), coded.dictionary
        text = np.repeat(np.arange(self.size), pc.list_value_length(lists).to_numpy())
        there = pc.not_equal(self.words, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
        self.codes, self.text = codes[there].astype(np.int64), text[there]

    def per_text(self, at: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(at, weights, self.size)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Each feature of each text: (text, feature), words first, then pairs of neighbours."""
        hashes = pd.util.hash_array(self.words.to_numpy(zero_copy_only=False), categorize=False)[self.codes]
        pair = self.text[1:] == self.text[:-1]
        pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:])[pair]
        mixed = np.concatenate([hashes, pairs * np.uint64(0xC2B2AE3D27D4EB4F)])
        return np.concatenate([self.text, self.text[1:][pair]]), (mixed >> np.uint64(32)).astype(np.int64) % FEATURES

    def repeated_words(self) -> np.ndarray:
        """Words of each text inside windows of eight words that the text holds twice or more."""
        window, span = self.codes, 1
        while span < _WINDOW:  # the code of a window comes from those of its halves
            if len(window) <= span:
                return np.zeros(self.size, np.int64)
            window = pd.factorize(window[:-span] * (window.max() + 1) + window[span:])[0].astype(np.int64)
            span *= 2
        whole = np.flatnonzero(self.text[: len(window)] == self.text[_WINDOW - 1 :])
        found = pd.factorize(self.text[whole] * (window.max() + 1) + window[whole])[0]
        starts = whole[np.bincount(found)[found] > 1] if len(whole) else whole
        edges = np.bincount(starts, minlength=len(self.text) + 1) - np.bincount(starts + _WINDOW, minlength=len(self.text) + 1)
        return self.per_text(self.text[np.cumsum(edges)[:-1] > 0])

    def repeated_lines(self) -> np.ndarray:
        """Lines of each text that hold a word and equal an earlier line."""
        lists = pc.split_pattern(self.texts, "\n")
        coded = lists.flatten().dictionary_encode()
        text = np.repeat(np.arange(self.size), pc.list_value_length(lists).to_numpy())
        worded = pc.match_substring_regex(coded.dictionary, "[^\\x20\\x09-\\x0D]").to_numpy(zero_copy_only=False)
        codes = coded.indices.to_numpy()
        keep = worded[codes]
        lines = pd.DataFrame({"text": text[keep], "line": codes[keep]})
        return self.per_text(lines["text"][lines.duplicated()])

    def statistics(self) -> dict[str, np.ndarray]:
        chars = pc.utf8_length(self.words).to_numpy()[self.codes] if len(self.codes) else None
        found = (
            self.per_text(self.text), self.per_text(self.text, chars),
            pc.count_substring_regex(self.texts, "[#*$%&|<>]").to_numpy(), self.repeated_lines(), self.repeated_words(),
        )
        return {n: f.astype(np.int64) for n, f in zip(STATISTICS, found)}


def fit(docs: DataFrame, trusted: str, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each feature, counted over all ``docs``; ``trusted`` is a boolean column.

    Rows where ``trusted`` is null count as part of the corpus only. Without any row all ratios are 0. The result has one number
    per feature, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for rows in text_slices(batches, "text"):
            at, feature = _Words(rows["text"]).features()
            sure = rows["trusted"].to_numpy(zero_copy_only=False)[at].astype(bool)
            counts += [np.bincount(feature[sure], minlength=FEATURES), np.bincount(feature, minlength=FEATURES)]
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], ["feature", "target", "raw"])

    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(trusted), F.lit(False)).alias("trusted"))
    counted = rows.mapInArrow(count, "feature long, target long, raw long")
    sums = counted.groupBy("feature").agg(F.sum("target"), F.sum("raw")).toPandas().to_numpy(np.int64)
    target, raw = np.zeros(FEATURES), np.ones(FEATURES)
    target[sums[:, 0]], raw[sums[:, 0]] = sums[:, 1], sums[:, 2] + 1
    raw /= raw.sum()
    prior = _PRIOR * FEATURES
    return np.log((target + prior * raw) / (target.sum() + prior) / raw)


def fit_labelled(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The ratios for ``docs``, trusting those that ``labels`` calls good (``quality`` 1) and not toxic."""
    good = labels.where("quality = 1 AND toxic = 0").select("doc_id", F.lit(True).alias("trusted")).distinct()
    # One plan for any number of labels, so its cost follows the input.
    return fit(docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left"), "trusted")


def _judge(texts: pa.Array, ratios: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    words = _Words(texts)
    at, feature = words.features()
    score = words.per_text(at, ratios[feature]) / np.maximum(words.per_text(at), 1)
    found = words.statistics()
    failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
    return found | {"score": score, "base_failed": failed, "kept": ~failed & (score >= threshold)}


def judged(
    docs: DataFrame, ratios: np.ndarray, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """One row per document: ``key``, its statistics, ``score``, ``base_failed`` and ``kept``.

    A text fails the base rules with under 20 words, or if over 30% of its words lie in repeated
    windows. ``kept`` also needs a ``score`` of ``threshold``. A null text counts as empty, and an empty one fails. Other
    columns are left out; repeated rows are judged alike.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            found = _judge(rows["text"], ratios, threshold)
            yield pa.RecordBatch.from_arrays([rows["key"], *map(pa.array, found.values())], ["key", *found])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind, counts = rows.schema["key"].dataType.simpleString(), ", ".join(f"{s} long" for s in STATISTICS)
    schema = f"key {kind}, {counts}, score double, base_failed boolean, kept boolean"
    return rows.mapInArrow(judge, schema).withColumnRenamed("key", key)


def filtered(docs: DataFrame, ratios: np.ndarray, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text ``judged`` would keep."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, text):
            yield rows.filter(pa.array(_judge(rows[text], ratios, threshold)["kept"]))

    return docs.mapInArrow(choose, docs.schema)
