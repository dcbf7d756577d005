"""Token ids of whole texts, in Arrow batches of bounded size."""

from __future__ import annotations

import functools
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space starts a new part, and so does a full stop or comma after a letter. Only after letters that every normaliser
# leaves as one letter, though: others may end in a mark, which belongs with the sign that follows.
_PART = re.compile(r"\s*+[^\W\d_]++(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[\s.,])|\s*+\S++|\s++")
# White space to Python only.
_UNSURE = re.compile("[\x1c-\x1f]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """File ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of ``text``, or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


PARTS = 1_400_000


@functools.cache
def encoder(path: str, most: int = PARTS) -> Encoder:
    """The process's encoder for ``path``: later tasks of a Python worker find its parts known."""
    return Encoder(path, most)


class Encoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, each distinct part once.

    A text is cut where white space follows something else, and after letters before a full stop or comma.
    The tokenizers meant here never join text across such a cut, so a text's ids are those of its
    parts in a row. At most ``most`` parts are remembered, about 300 bytes each; those not seen for longest go first.
    """

    def __init__(self, path: str, most: int = PARTS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._most = most
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each part with its ids. Words after a space are encoded many at a time, as one text, which costs less."""
        words = [p for p in parts if p[0] == " " and p[1:2].isalpha()]
        runs = [words[i : i + 64] for i in range(0, len(words), 64)] + [[p] for p in parts if not (p[0] == " " and p[1:2].isalpha())]
        for i in range(0, len(runs), 64):
            some = runs[i : i + 64]
            for run, found in zip(some, self._tokenizer.encode_batch(["".join(r) for r in some], add_special_tokens=False)):
                ids = array("I", found.ids).tobytes()
                if len(run) > 1:
                    starts = [start for start, _ in found.offsets]
                    cuts = [4 * bisect_left(starts, end) for end in accumulate(map(len, run))]
                    yield from zip(run, (ids[i:j] for i, j in pairwise([0, *cuts])))
                else:
                    yield run[0], ids

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text is empty."""
        parts = [[t] if t and _UNSURE.search(t) else _PART.findall(t) for t in (t or "" for t in texts)]
        needed = set().union(*parts)
        new = [p for p in needed if p not in self._known]
        if len(self._known) + len(new) > self._most // 2:
            self._older, self._known, new = self._known, {}, needed
        again = {p: ids for p in new if (ids := self._older.get(p)) is not None}
        self._known.update(again)
        self._known.update(self._encode([p for p in new if p not in again]))
        return [b"".join(map(self._known.__getitem__, p)) for p in parts]
