"""Collocations against brute force, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from quotelake.llm import phrases


def _brute(rows, longest=3, least=10, most=2000, within=50):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    kept = {p: n for p, n in counts.items() if n >= least and len(p[1]) > 1}
    covered = Counter()
    for (lang, words), n in kept.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                covered[lang, words[i : i + k]] = max(covered[lang, words[i : i + k]], n)
    found = []
    for (lang, words), a in kept.items():
        if 100 * covered[lang, words] >= within * a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, ranks = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _texts():
    draw = random.Random(5)
    words = ["new", "York", "city", "é", "\x01", " x", "the", "The", "of", "a-b", "état", "#"] + [f"w{i}" for i in range(30)]
    glue = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ! "]
    rows = []
    for i in range(300):
        text = "".join(w + draw.choice(glue) for w in draw.choices(words, range(len(words), 0, -1), k=draw.randint(0, 60)))
        rows.append((draw.choice(["en", "fr", None, "und"]), text + " new york city" * (i % 3)))
    return rows + [("en", None), ("en", ""), ("de", " ,. \n"), ("it", "solo"), rows[0], ("fr", "mot " * 70_000)]


def test_collocations(spark):
    rows = _texts()
    docs = spark.createDataFrame([(*r, "n") for r in rows], "lang string, text string, phrase string").repartition(3)
    for options in ({}, {"longest": 4, "least": 5, "most": 7}, {"longest": 2, "within": 101}):
        found = sorted(map(tuple, phrases.collocations(docs, **options).collect()))
        assert found and found == _brute(rows, **options), options


def test_parts_of_any_size_give_the_same_counts(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(2)
    whole, parts = phrases.counted(docs), phrases.counted(docs, hashes=50, trie_bytes=900)
    assert whole.count() > 150 and sorted(whole.collect()) == sorted(parts.collect())


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_trie():
    draw = random.Random(3)
    known = sorted({bytes(draw.choices(range(97, 97 + spread), k=draw.randint(0, 9))) for spread in (2, 26, 150) for _ in range(3000)})
    trie = phrases.Trie(pa.array(known, pa.binary()))
    assert all(trie.phrase[trie.walk(p)] == i for i, p in enumerate(known))
    for text in (bytes(draw.choices(range(256), k=draw.randint(1, 4))) for _ in range(3000)):
        state = trie.walk(text)
        assert (state is not None and trie.phrase[state] >= 0) == (text in known)
