"""Finds texts that are known licences or licence notices, by digests of a canonical form.

Letter case, punctuation, copyright lines and equivalent spellings do not count. What is left of a text
is hashed as a whole and joined to the digests of the known texts, so a match is exact. The units
compared are a document's whole text and each of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that mean the same, applied in this order to lower-case words without punctuation.
SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"),
    ("released under", "licensed under"),
    ("distributed under", "licensed under"),
    ("available under", "licensed under"),
    ("this work is licensed", "licensed"),
    ("this project is licensed", "licensed"),
    ("this software is licensed", "licensed"),
    ("under the terms of", "under"),
    ("creative commons attribution noncommercial", "cc by nc"),
    ("creative commons attribution", "cc by"),
    ("gnu general public license", "gpl"),
    ("gnu gpl", "gpl"),
    ("version ", "v"),
    ("gpl v", "gplv"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Licence and text: full licences, with and without their title, then notices.
KNOWN = (
    ("MIT", _MIT),
    ("MIT", "MIT License " + _MIT),
    ("MIT", "The MIT License (MIT) " + _MIT),
    ("ISC", _ISC),
    ("ISC", "ISC License " + _ISC),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


# A line that names who holds the rights: it starts with a sign or the word and gives a sign or a year, wherever
# a licence's own sentences about copyright are wrapped.
_RIGHTS = r"(?m)^[^\p{L}\p{N}©\r\n]*(?:©|copyright\s*(?:©|\(c\))|(?:copyright|\(c\)).*\d{4}|all rights reserved).*$"


def _lines(text: Column) -> Column:
    """The lines of ``text`` in lower-case words, without punctuation, copyright lines and blank lines."""
    bare = F.regexp_replace(F.regexp_replace(F.lower(text), _RIGHTS, ""), r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(bare, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _spelled(words: Column) -> Column:
    """``words`` in one spelling."""
    out = F.concat(F.lit(" "), words, F.lit(" "))
    for found, kept in SPELLINGS:
        # A trailing space stands for itself; other spellings are whole words.
        end = "" if found.endswith(" ") or found.endswith(" v") else " "
        out = F.replace(out, F.lit(f" {found}{end}"), F.lit(f" {kept}{end}"))
    return F.trim(out)


def canonical(text: Column) -> Column:
    """``text`` in lower-case words of one spelling, without punctuation and copyright lines."""
    return _spelled(F.array_join(_lines(text), " "))


def found(docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``licences`` (sorted, without repeats) and ``whole_text``.

    ``whole_text`` says that the document is nothing but a known licence or notice. Null, empty and
    unlicensed texts have an empty array. Rows that share a key, null keys too, share their licences; other
    columns are left out.
    """
    texts = docs.sparkSession.createDataFrame(list(known), "licence string, text string")
    digests = texts.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    lines = rows.select("key", _lines(F.col("text")).alias("lines"))
    units = F.concat(
        F.array(F.struct(F.array_join("lines", " ").alias("words"), F.lit(True).alias("whole"))),
        F.transform("lines", lambda line: F.struct(line.alias("words"), F.lit(False).alias("whole"))),
    )
    exploded = lines.select("key", F.explode(units).alias("unit"))
    hashed = exploded.select("key", "unit.whole", F.sha2(_spelled(F.col("unit.words")), 256).alias("digest"))
    # One row per known text.
    hits = hashed.join(F.broadcast(digests), "digest").groupBy(F.col("key").alias("owner")).agg(
        F.array_sort(F.collect_set("licence")).alias("licences"), F.max("whole").alias("whole_text")
    )
    return rows.select("key").join(hits, F.col("key").eqNullSafe(F.col("owner")), "left").select(
        F.col("key").alias(key), F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"),
    )
