"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted exactly in three passes over the texts, each in numpy over whole buffers of bytes:

1. Every phrase is hashed, and the hashes are counted. Such a count is never below the phrase's own, and
   whatever holds a rare part is rare itself, so phrases with a rare hash can be left out.
2. The phrases with frequent hashes are the candidates; each is gathered once as text.
3. The candidates form double-array tries of bounded size. Each trie is broadcast; all words' positions in a
   text walk through it at once, a byte at a time, and the states in which phrases end are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.encoding import text_slices
from quotelake.llm.order import kept, running_sum

_SPACE, _BREAK = 32, 10
# Upper-case ASCII letters become lower-case; tabs are spaces; punctuation and line ends break phrases.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[9] = _SPACE
_FOLDED[list(b".,;:!?\x0a\x0b\x0c\x0d")] = _BREAK
# Random odd numbers for hashing: one for each byte, each place in a word and each further word.
_DRAW = np.random.default_rng(12)
_BYTE = _DRAW.integers(1 << 63, size=256, dtype=np.uint64) | np.uint64(1)
_BYTE[[_SPACE, _BREAK]] = 0
_PLACE = _DRAW.integers(1 << 63, size=1 << 12, dtype=np.uint64) | np.uint64(1)
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(39)  # 25 bits of a hash tell most rare ones from frequent ones
_HELD = 1 << 22


class Words:
    """The words of some texts in one buffer, each followed by a space, or by a break where a piece ends."""

    def __init__(self, texts: list[bytes]):
        raw = _FOLDED[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        inside = (raw != _SPACE) & (raw != _BREAK)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        self.count = len(starts)
        self.broken = np.logical_or.reduceat(raw == _BREAK, ends) if self.count else np.zeros(0, bool)
        raw[ends] = np.where(self.broken, _BREAK, _SPACE)
        inside[ends] = True
        self.buffer = raw[inside]
        self.at = np.concatenate([[0], np.cumsum(ends - starts + 1)])

    def phrases(self, words: int) -> np.ndarray:
        """The numbers of the words at which a phrase of ``words`` words starts."""
        whole = np.ones(max(0, self.count - words + 1), bool)
        for i in range(words - 1):
            whole &= ~self.broken[i : i + len(whole)]
        return np.flatnonzero(whole)

    def texts(self, first: np.ndarray, words: int) -> pa.BinaryArray:
        """The phrases of ``words`` words that start at the words ``first``."""
        start, sizes = self.at[first], self.at[first + words] - 1 - self.at[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        found = self.buffer[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(found)])

    def hashes(self, most: int, lang: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1 to ``most`` words: the word at which each starts, and its hash."""
        each = np.zeros(self.count, np.uint64)
        for low in range(0, self.count, 1 << 17):  # bounds the memory, whatever the texts' length
            at = self.at[low : low + (1 << 17) + 1]
            place = np.arange(at[0], at[-1]) - np.repeat(at[:-1], np.diff(at))
            values = _BYTE[self.buffer[at[0] : at[-1]]] * _PLACE[place % len(_PLACE)]
            each[low : low + len(at) - 1] = np.add.reduceat(values, at[:-1] - at[0])
        seed = np.uint64(sum(b * (i + 1) * 0x9E3779B1 for i, b in enumerate(lang.encode())) & 0xFFFFFFFFFFFF)
        found = np.full(self.count, seed)
        for words in range(1, most + 1):
            size = max(0, self.count - words + 1)
            found = (found[:size] ^ found[:size] >> np.uint64(29)) * _NEXT + each[words - 1 :]
            first = self.phrases(words)
            yield first, found[first]


class Trie:
    """A double-array trie: a state's next one lies at its base plus the byte read, if that place names it as origin."""

    def __init__(self, phrases: pa.BinaryArray):
        """``phrases`` are distinct and sorted."""
        parent, symbol, end = self._nodes(phrases)
        kids = np.bincount(parent[1:], minlength=len(parent))
        first = (np.cumsum(kids) - kids + 1).astype(np.int32)  # nodes are numbered level by level, so children lie in a row
        base, large = np.zeros(len(parent), np.int32), np.flatnonzero(kids > 15)
        free = np.ones(max(256 * len(large), len(parent) * 5 // 4) + 512, bool)
        free[0] = False

        def children(nodes: np.ndarray) -> np.ndarray:
            many = kids[nodes]
            return np.repeat(first[nodes] - np.cumsum(many) + many, many) + np.arange(many.sum())

        # Nodes with many children get a range of their own, the others any places that are free, the only children last.
        base[large] = 1 + 256 * np.arange(len(large))
        free[base[parent[children(large)]] + symbol[children(large)]] = False
        draw = np.random.default_rng(0)
        for low, high in ((8, 15), (5, 7), (4, 4), (3, 3), (2, 2)):
            waiting = np.flatnonzero((kids >= low) & (kids <= high))
            while len(waiting):
                tried, many = draw.integers(1, len(free) - 256, len(waiting)), kids[waiting]
                slot, owner = np.repeat(tried, many) + symbol[children(waiting)], np.repeat(np.arange(len(waiting)), many)
                taker = np.empty(len(free), np.int32)
                taker[slot] = owner
                placed = np.logical_and.reduceat(free[slot] & (taker[slot] == owner), np.cumsum(many) - many)
                base[waiting[placed]] = tried[placed]
                free[slot[np.repeat(placed, many)]] = False
                waiting = waiting[~placed]
        single = np.flatnonzero(kids == 1)
        base[single] = np.flatnonzero(free[256:])[: len(single)] + 256 - symbol[first[single]]
        state = base[parent] + symbol
        state[0] = 0
        self.base, self.origin, self.phrase = (np.full(len(free) + 256, v, np.int32) for v in (0, -1, -1))
        self.base[state], self.origin[state[1:]] = base, state[parent[1:]]
        self.phrase[state[end]] = np.arange(len(phrases))
        self.size = len(phrases)

    @staticmethod
    def _nodes(phrases: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each node's parent and byte, level by level from the root on, and the node at which each phrase ends."""
        offsets = np.frombuffer(phrases.buffers()[1], np.int32)[phrases.offset : phrases.offset + len(phrases) + 1]
        buffer, starts, sizes = np.frombuffer(phrases.buffers()[2] or b"", np.uint8), offsets[:-1], np.diff(offsets)
        parents, symbols, node, made, depth = [np.zeros(1, np.int32)], [np.zeros(1, np.uint8)], np.zeros(len(phrases), np.int32), 1, 0
        going = np.flatnonzero(sizes > 0)
        while len(going):
            byte, above = buffer[starts[going] + depth], node[going]
            new = np.concatenate([[True], (byte[1:] != byte[:-1]) | (above[1:] != above[:-1])])
            parents.append(above[new])
            symbols.append(byte[new])
            node[going] = made + np.cumsum(new) - 1
            made, depth = made + int(new.sum()), depth + 1
            going = going[sizes[going] > depth]
        return np.concatenate(parents), np.concatenate(symbols), node

    def walk(self, text: bytes) -> int | None:
        """The state after ``text``, or None."""
        state = 0
        for byte in text:
            after = int(self.base[state]) + byte
            if self.origin[after] != state:
                return None
            state = after
        return state

    def count(self, words: Words, start: int) -> np.ndarray:
        """How often each phrase starts at one of ``words`` when every walk begins in state ``start``."""
        ends = (words.buffer == _SPACE) | (words.buffer == _BREAK)
        at, state, found = words.at[:-1], np.full(words.count, start, np.int32), [np.zeros(0, np.int32)]
        while len(at):
            after = self.base[state] + words.buffer[at]
            going = self.origin[after] == state
            at, state = at[going] + 1, after[going]
            found.append(self.phrase[state[ends[at]]])
        found = np.concatenate(found)
        return np.bincount(found[found >= 0], minlength=self.size)


def _languages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for rows in text_slices(batches, "text"):
        texts = rows["text"].cast(pa.binary())
        for lang in pc.unique(rows["lang"]).to_pylist():
            yield lang, Words(texts.filter(pc.equal(rows["lang"], lang)).to_pylist())


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on: sorted numbers compress well this way."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: list[bytes], kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(p, np.uint8).reshape(size, -1).T.copy().view(kind)[:, 0] for p in planes])


def _frequent(texts: DataFrame, sizes: range, least: int, ranges: int, within: DataFrame | None = None) -> DataFrame:
    """Hashes that phrases of ``sizes`` words have ``least`` times or more.

    With ``within``, the frequent hashes of phrases one word shorter, only phrases count that hold two of those. Each task's
    hashes travel in blocks, one for each of ``ranges`` ranges (a power of two), and are summed range by range.
    """
    near = within and texts.sparkSession.sparkContext.broadcast(_bits(within))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            of = found >> np.uint64(65 - ranges.bit_length())
            cuts = np.flatnonzero(np.diff(of, prepend=np.uint64(ranges)))
            parts = [slice(i, j) for i, j in pairwise([*cuts, len(found)])]
            blocks = [pa.array([_planes(v[p]) for p in parts], pa.binary()) for v in (found, n.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array(of[cuts].astype(np.int32)), *blocks], ["range", "hashes", "n"])

        held: list[np.ndarray] = []
        known = near and np.unpackbits(near.value).view(bool)
        for lang, words in _languages(batches):
            inner = np.zeros(words.count + 1, bool)
            for size, (first, found) in enumerate(words.hashes(sizes[-1], lang), 1):
                if size in sizes:
                    held.append(found[inner[first] & inner[first + 1]] if near else found)
                elif size == sizes[0] - 1:
                    inner[first] = known[found >> _SHIFT]
            if sum(map(len, held)) > _HELD:
                yield counted()
                held = []
        if held:
            yield counted()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, blocks in groupby(rows, itemgetter(0)):
            _, hashes, n = zip(*blocks)
            hashes, n = _values(hashes, "u8"), _values(n, "u4")
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
            often = np.add.reduceat(n[order], first, dtype=np.int64) >= least
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first[often]].view(np.int64))], ["hash"])

    dealt = texts.mapInArrow(count, "range int, hashes binary, n binary").repartition("range").sortWithinPartitions("range")
    return kept(dealt.mapInArrow(total, "hash long"))


def _bits(hashes: DataFrame) -> np.ndarray:
    """A table of bits, one for each possible start of a hash, that tells which starts occur in ``hashes``."""
    starts = hashes.select(F.shiftrightunsigned("hash", int(_SHIFT)).cast("int").alias("start")).distinct().toArrow()["start"]
    known = np.zeros(1 << (64 - int(_SHIFT)), bool)
    known[starts.to_numpy()] = True
    return np.packbits(known)


def _named(texts: DataFrame, frequent: DataFrame, most: int, total: bool) -> DataFrame:
    """The phrase in ``texts`` of each hash in ``frequent``; with ``total`` also the number of words, as phrase ''."""
    shared = texts.sparkSession.sparkContext.broadcast(np.sort(frequent.toArrow()["hash"].to_numpy().view(np.uint64)))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        near = np.zeros(1 << (64 - int(_SHIFT)), bool)
        near[known >> _SHIFT] = True
        new = np.ones(len(known), bool)
        for lang, words in _languages(batches):
            out, hashes = [pa.array([b""] if total and words.count else [], pa.binary())], []
            for size, (first, found) in enumerate(words.hashes(most, lang), 1):
                likely = near[found >> _SHIFT]
                first, found = first[likely], found[likely]
                place = np.searchsorted(known[:-1], found)
                sure = (known[place] == found) & new[place]
                place, one = np.unique(place[sure], return_index=True)
                new[place] = False
                out.append(words.texts(first[sure][one], size))
                hashes.append(known[place].view(np.int64))
            phrases = pa.concat_arrays(out)
            n = np.zeros(len(phrases), np.int64)
            n[: len(out[0])] = words.count
            hashes = np.concatenate([n[: len(out[0])] * 0, *hashes])
            langs = pa.array([lang]).take(pa.array(n * 0))
            yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(hashes), pa.array(n)], ["lang", "phrase", "hash", "n"])

    found = texts.mapInArrow(name, "lang string, phrase binary, hash long, n long")
    return kept(found.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "hash").agg(F.sum("n").alias("n")))


def _trie_counts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """How often each of ``candidates`` (``entry``, ``number``) occurs in ``texts``: one row per number and task."""
    rows = candidates.select("entry", "number").toArrow().sort_by("entry").combine_chunks()
    trie, numbers = Trie(rows["entry"].chunk(0)), rows["number"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast((trie, numbers))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, numbers = shared.value
        counts = np.zeros(len(numbers), np.int64)
        for lang, words in _languages(batches):
            if start := trie.walk(lang.encode() + b"\n"):
                counts += trie.count(words, start)
        seen = np.flatnonzero(counts)
        for low in range(0, len(seen), 1 << 16):
            part = seen[low : low + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers[part]), pa.array(counts[part])], ["number", "n"])

    return texts.mapInArrow(count, "number long, n long")


def counted(
    docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = 3, least: int = 10,
    hashes: int = 1 << 22, trie_bytes: int = 16 << 20, range_bytes: int = 8 << 20,
) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to ``longest`` words that occurs ``least`` times or more.

    Phrase '' stands for all words of a language. At most ``hashes`` frequent hashes and tries of ``trie_bytes`` of text
    (or one phrase) are broadcast at a time, and a task sums the hashes of about ``range_bytes`` of text at a time; beyond that the texts are read once more for each further part. A phrase is
    lost only if another frequent one has the same 64-bit hash.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 2 << (size // range_bytes).bit_length()
    frequent = last = _frequent(texts, range(1, min(longest, 2) + 1), least, ranges)
    for size in range(3, longest + 1):
        last = _frequent(texts, range(size, size + 1), least, ranges, last)
        frequent = frequent.union(last)
    parts, named = -(-frequent.count() // hashes) or 1, []
    for i in range(parts):
        some = frequent.where(F.pmod("hash", F.lit(parts)) == i)
        # An eighth of the texts names most phrases; all texts are then searched for those that are still missing.
        named.append(_named(texts.where(F.pmod(F.xxhash64("text"), F.lit(8)) == 0), some, longest, False))
        named.append(_named(texts, some.join(named[-1], "hash", "left_anti"), longest, i == 0))
    named = reduce(DataFrame.union, named)
    entry = F.concat("lang", F.lit("\n"), "phrase").cast("binary")
    sized = named.where("phrase != ''").select(
        "lang", "phrase", entry.alias("entry"), F.octet_length(entry).cast("long").alias("size"), F.lit("").alias("all")
    )
    # The bytes before a phrase number it, and tell which trie it belongs to.
    candidates = kept(running_sum(sized, "all", ["entry"], "size", "number").select("lang", "phrase", "entry", "number"))
    last, counts = candidates.agg(F.max("number")).first()[0], None
    for low in range(0, (last or 0) + 1, trie_bytes):
        found = _trie_counts(texts, candidates.where(F.col("number").between(low, low + trie_bytes - 1)))
        counts = found if counts is None else counts.union(found)
    summed = counts.repartition("number").groupBy("number").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    phrases = candidates.join(summed, "number").select("lang", "phrase", "n")
    return kept(phrases.union(named.where("phrase = ''").select("lang", "phrase", "n")))


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = 3, least: int = 10, most: int = 2000, within: int = 50
) -> DataFrame:
    """The ``most`` best phrases of two words or more in each language: ``lang``, ``rank``, ``phrase`` and its figures.

    Words are split by spaces and tabs and lie in one piece, between punctuation marks or line ends; A-Z count as a-z. ``a`` is how often the phrase
    occurs, ``l`` and ``r`` how often its parts do when it is cut where that gives the lowest ``score``, a million times a * a / (l * r), rounded
    down; ``n`` is the number of words of the language. A phrase is left out if ``within`` percent of it, or more, lie in one
    longer phrase. Ties go to the more frequent phrase, then to the first in byte order. A null language is 'und'; null and empty texts have no
    words; repeated rows count each time; other columns are ignored, and an empty table gives no rows.
    """
    counts = counted(docs, lang, text, longest, least)
    words = counts.where("phrase != ''").withColumn("words", F.split("phrase", " ", -1))
    long = words.where(F.size("words") > 1)

    def joined(first: int, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    inner = [
        F.when(F.size("words") >= max(first + size - 1, size + 1), joined(first, F.lit(size)))
        for size in range(2, longest) for first in range(1, longest - size + 2)
    ]
    parts = long.select("lang", F.col("n").alias("outer"), F.explode(F.array_compact(F.array(*inner))).alias("phrase")) if inner else None
    if parts is not None:
        held = parts.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
        long = long.join(held, ["lang", "phrase"], "left").where(F.expr(f"outer IS NULL OR 100 * outer < {within} * n"))
    cuts = F.filter(F.sequence(F.lit(1), F.lit(longest - 1)), lambda k: k < F.size("words"))
    cut = long.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(cuts).alias("k")).select(
        "lang", "phrase", "a", "k", joined(1, F.col("k")).alias("first"), joined(F.col("k") + 1, F.size("words")).alias("rest")
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    wide = {c: f"CAST({c} AS DECIMAL(16, 0))" for c in "alr"}
    score = F.expr(f"CAST(1000000 * {wide['a']} * {wide['a']} DIV ({wide['l']} * {wide['r']}) AS LONG)")
    scored = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = counts.where("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
