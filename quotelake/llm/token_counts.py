"""Token counts of whole texts, with each distinct pre-token counted once for the whole corpus.

Texts are cut into pre-tokens at places that no piece of the vocabulary spans, so a text's token
count is the sum over its pre-tokens. Documents are taken in blocks; a block lists each
pre-token once, with the documents that hold it and how often. The distinct pre-tokens get their
counts from the tokenizer, join those lists, and the products are summed per document. No token id is kept.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.encoding import text_slices

# Stands between pre-tokens. In a text it is a token of its own, as is a line break.
_CUT = "\x1f"
_BLOCK_BYTES, _BLOCK_ROWS = 32 << 20, 1 << 16
_MOST_TIMES = 255
_FREQUENCIES = "part string, block long, owners binary, documents array<struct<key:long,bytes:long>>"
_PRODUCTS = "block long, owners binary, tokens binary, documents array<struct<key:long,bytes:long>>"


@functools.cache
def _tokenizer(path: str):
    """The tokenizer, once it is clear that its pieces keep within pre-tokens."""
    from sentencepiece import SentencePieceProcessor

    found = SentencePieceProcessor(model_file=path)
    pieces = (found.id_to_piece(i) for i in range(found.get_piece_size()))
    if any(regex.search(r"(?s)[^▁]▁|\p{L}[.,]|.[\n\x1f]|[\n\x1f].", p) for p in pieces):
        raise ValueError("this vocabulary has pieces that span pre-tokens")
    return found


def _pre_tokens(texts: pa.Array) -> pa.ListArray:
    """Each text cut before spaces and between letters and a full stop or comma."""
    spaced = pc.replace_substring(pc.replace_substring(texts, "▁", " "), _CUT, "\n")
    # The tokenizer puts a space before a text that is not empty.
    begun = pc.if_else(pc.equal(spaced, ""), "", pc.binary_join_element_wise(" ", spaced, ""))
    cut = pc.replace_substring_regex(begun, "([^ ]) ", f"\\1{_CUT} ")
    return pc.split_pattern(pc.replace_substring_regex(cut, r"(\pL)([.,])", f"\\1{_CUT}\\2"), _CUT)


def _lists(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """Binary values cut from one buffer at ``ends``."""
    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(values)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size, rows = [], 0, 0
    for batch in text_slices(batches, "text"):
        held.append(batch)
        size, rows = size + batch["text"].nbytes, rows + len(batch)
        if size >= _BLOCK_BYTES or rows >= _BLOCK_ROWS - 10_000:
            yield pa.Table.from_batches(held)
            held, size, rows = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block a row for each pre-token, and one that names the block's documents."""
    schema = pa.schema([("part", pa.string()), ("block", pa.int64()), ("owners", pa.binary()),
                        ("documents", pa.list_(pa.struct([("key", pa.int64()), ("bytes", pa.int64())])))])
    for number, rows in enumerate(_blocks(batches)):
        block = TaskContext.get().partitionId() << 32 | number
        texts = pc.fill_null(rows["text"], "").combine_chunks()
        sizes, keys = pc.binary_length(texts).cast(pa.int64()), rows["key"].combine_chunks()
        documents = pa.StructArray.from_arrays([keys, sizes], ["key", "bytes"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{_CUT}{block}"]), pa.array([block]), pa.array([None], pa.binary()),
             pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), documents)], schema=schema)
        owner, codes, words, done = [], [], [], 0
        for start in range(0, len(texts), 2048):  # bounds the memory of the cut texts
            lists = _pre_tokens(texts.slice(start, 2048))
            coded = lists.flatten().dictionary_encode()
            owner.append(start + np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()))
            codes.append(coded.indices.to_numpy().astype(np.int64) + done)
            words.append(coded.dictionary)
            done += len(coded.dictionary)
        joined = pa.concat_arrays(words).dictionary_encode()
        # Sorted neighbours share their beginnings, which the shuffle's compression makes use of.
        order = pc.sort_indices(joined.dictionary).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        parts = joined.dictionary.take(pa.array(order))
        pairs = rank[joined.indices.to_numpy()][np.concatenate(codes)] * len(texts) + np.concatenate(owner)
        del owner, codes, words, joined  # room for the sort
        pairs, times = np.unique(pairs, return_counts=True)
        entries = -(-times // _MOST_TIMES)  # a count too large for a byte takes several entries
        last = np.cumsum(entries) - 1
        counts = np.full(last[-1] + 1, _MOST_TIMES, np.uint8)
        counts[last] = times - (entries - 1) * _MOST_TIMES
        pairs = np.repeat(pairs, entries)
        packed = np.empty(len(pairs), [("document", "<u2"), ("times", "u1")])
        packed["document"], packed["times"] = pairs % len(texts), counts
        ends = np.searchsorted(pairs // len(texts), np.arange(len(parts)), "right") * packed.itemsize
        owners = _lists(packed.tobytes(), ends)
        for start in range(0, len(owners), 50_000):
            some = owners.slice(start, 50_000)
            yield pa.RecordBatch.from_arrays(
                [parts.slice(start, 50_000), pa.array(np.full(len(some), block)), some,
                 pa.nulls(len(some), schema.field("documents").type)], schema=schema)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block the documents' tokens from the pre-tokens seen, summed before they are sent on."""
    entry = np.dtype([("document", "<u2"), ("times", "u1")])
    schema = pa.schema([("block", pa.int64()), ("owners", pa.binary()), ("tokens", pa.binary()),
                        ("documents", pa.list_(pa.struct([("key", pa.int64()), ("bytes", pa.int64())])))])
    held: list[pd.Series] = []

    def summed() -> pa.RecordBatch:
        total = pd.concat(held).groupby(level=0, sort=True).sum()
        place, tokens = total.index.to_numpy(), total.to_numpy()
        blocks, first = np.unique(place >> 16, return_index=True)
        ends = np.append(first[1:], len(place))
        owners = (place & 0xFFFF).astype("<u2").tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks), _lists(owners, ends * 2), _lists(tokens.astype("<u4").tobytes(), ends * 4),
             pa.nulls(len(blocks), schema.field("documents").type)], schema=schema)

    for batch in batches:
        named = batch.filter(pc.is_valid(batch["documents"]))
        if len(named):
            empty = pa.nulls(len(named), pa.binary())
            yield pa.RecordBatch.from_arrays([named["block"], empty, empty, named["documents"]], schema=schema)
        rows = batch.filter(pc.is_valid(batch["owners"]))
        if len(rows):
            entries = np.frombuffer(b"".join(rows["owners"].to_pylist()), entry)
            each = pc.binary_length(rows["owners"]).to_numpy() // entry.itemsize
            place = np.repeat(rows["block"].to_numpy() << 16, each) | entries["document"]
            tokens = np.repeat(rows["tokens"].to_numpy(), each) * entries["times"]
            held.append(pd.Series(tokens, place).groupby(level=0, sort=False).sum())
        if sum(map(len, held)) > 2_000_000:
            yield summed()
            held = []
    if held:
        yield summed()


def _totals(rows: pa.Table) -> pa.Table:
    """The documents of one block with their token counts."""
    documents = rows["documents"].combine_chunks().flatten()
    tokens = np.zeros(len(documents), np.int64)
    for owners, some in zip(rows["owners"].to_pylist(), rows["tokens"].to_pylist()):
        if owners:
            tokens[np.frombuffer(owners, "<u2")] += np.frombuffer(some, "<u4")
    keys, sizes = documents.flatten()
    return pa.table([keys, sizes, pa.array(tokens)], ["key", "n_bytes", "n_tokens"])


def counted(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` (a long), ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is a SentencePiece model whose pieces keep within pre-tokens, else an error is
    raised. A null or empty text has no tokens. Rows with null or repeated keys are counted each for itself; an
    empty table gives no rows. Other columns are left out.
    """

    @F.pandas_udf("long")
    def tokens(parts: pd.Series) -> pd.Series:
        # A line break before each part keeps the tokenizer from adding a space to it.
        encode, lead = _tokenizer(tokenizer).encode, len(_tokenizer(tokenizer).encode("\n"))
        return pd.Series([len(ids) - lead for ids in encode(["\n" + p for p in parts], num_threads=1)])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    frequencies = rows.mapInArrow(_frequencies, _FREQUENCIES)
    parts = frequencies.where(~F.startswith("part", F.lit(_CUT))).select("part").distinct()
    joined = frequencies.join(parts.withColumn("tokens", tokens("part")), "part", "left")
    products = joined.mapInArrow(_products, _PRODUCTS)
    totals = products.groupBy("block").applyInArrow(_totals, "key long, n_bytes long, n_tokens long")
    return totals.withColumnRenamed("key", key)
