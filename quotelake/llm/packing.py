"""Training sequences without padding: documents cut into pieces of binary lengths.

A document of n tokens gives as many full-length pieces as fit, and one piece for each
binary digit of the rest. Every piece is a sequence of its own, so no sequence crosses documents and none
needs padding; batches are drawn from one length at a time. Each document
is cut where it lies: one pass, no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.encoding import PARTS, encoder, text_slices

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_TASK_BITS, _ROW_BITS = 24, 34


def binary_pieces(tokens: int, most: int) -> list[int]:
    """Lengths that sum to ``tokens``: copies of ``most`` (a power of two), then falling powers of two."""
    full, rest = divmod(tokens, most)
    return [most] * full + [1 << b for b in range(most.bit_length() - 2, -1, -1) if rest >> b & 1]


def packed(
    docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", most: int = 2048, parts: int = PARTS
) -> DataFrame:
    """One row per piece: ``key``, its place in the document, its ids, and its sequence.

    ``ids`` holds little-endian unsigned 32-bit token ids; each document ends with ``end_id``, so a
    null or empty text gives one piece of one token. ``sequence_id`` is unique and orders
    sequences by length, longest first, so each length is one range of ids. Rows with null or repeated keys are packed
    like any others; an empty table gives no rows. Other columns are left out. A Python worker remembers the ids of ``parts`` words at most.
    """
    if most < 1 or most & (most - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, parts), np.array([end_id], "<u4").tobytes()
        task = TaskContext.get().partitionId()
        if task >> _TASK_BITS:
            raise ValueError("too many partitions to number the sequences")
        made = dict.fromkeys((1 << b for b in range(most.bit_length())), 0)
        for rows in text_slices(batches, "text"):
            out = []
            for at, ids in enumerate(encode(rows["text"].to_pylist())):
                ids += end
                start, total = 0, len(ids) // 4
                for length in binary_pieces(total, most):
                    bucket = (most // length).bit_length() - 1
                    sequence = (bucket << _TASK_BITS | task) << _ROW_BITS | made[length]
                    made[length] += 1
                    out.append((at, start, length, ids[4 * start : 4 * (start + length)], total, sequence, 0))
                    start += length
            at, *columns = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [rows["key"].take(pa.array(at)), *(pa.array(c) for c in columns)],
                ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, {PIECES}").withColumnRenamed("key", key)
