"""Corpus jobs against brute force, on small rows with nulls, empty and odd texts, ties and repeats."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import graph, licences, mixture, near_copies, packing, quality, shards, token_counts, token_files
from quotelake.llm import url_rules, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


# Invented texts; the key is null or repeated in some rows.
TEXTS = [
    (1, _sentence(1, 300)), (2, _sentence(1, 300)), (3, _sentence(1, 290) + " changed at the end"), (4, _sentence(2, 5000)),
    (5, None), (6, ""), (7, "  \n\t "), (8, "one  two\n\nthree, Four. \x1f▁é <|endoftext|>"), (9, "a b c d e f g h " * 9),
    (None, _sentence(3, 40)), (10, _sentence(4, 30)), (10, _sentence(4, 30)), (11, "same line\nsame line\nother"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"s{i % 3}" if i % 4 else None, "extra", i) for i, (k, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, key int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_permutation_reaches_every_place(spark):
    for rows in (1, 2, 5, 97, 1000):
        places = spark.range(rows).select(shards.permuted(shards.F.col("id"), rows, 3)).toPandas().iloc[:, 0]
        assert sorted(places) == list(range(rows))


def test_shards(docs, nothing):
    rows = docs.select("doc_id", "text")
    placed = shards.shuffled(rows, ["doc_id"], 4, seed=1)
    found = placed.collect()
    for shard, size in Counter(r["shard"] for r in found).items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(size)) and size in (3, 4)
    again = shards.shuffled(rows.repartition(1), ["doc_id"], 4, seed=1).collect()
    assert Counter(found) == Counter(again) and len(found) == len(TEXTS)
    assert shards.shuffled(nothing.select("doc_id"), ["doc_id"], 4).collect() == []


@pytest.mark.parametrize("job", ["packing", "files"])
def test_token_ids(docs, nothing, job, tmp_path):
    from tokenizers import Tokenizer

    name, end = ("word_bpe_49k.json", 1) if job == "packing" else ("byte_bpe_50k.json", 0)
    tokenizer = Tokenizer.from_file(_path(name))
    want = sorted(
        (k or 0, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4").tobytes()) for k, t in TEXTS
    )
    if job == "packing":
        pieces = packing.packed(docs, _path(name), end, most=64).toPandas()
        assert pieces["sequence_id"].is_unique and (pieces["length"] & (pieces["length"] - 1) == 0).all()
        joined = Counter()
        for (_, _), group in pieces.fillna({"doc_id": 0}).groupby(["doc_id", "doc_tokens"]):
            starts = group.sort_values(["start", "sequence_id"])
            copies = (starts["start"] == 0).sum()
            ids = b"".join(starts["ids"].iloc[::copies])
            joined[(int(group["doc_id"].iloc[0]), ids)] += copies
        assert joined == Counter(want)
        assert packing.packed(nothing, _path(name), end).collect() == []
    else:
        files = token_files.write_token_files(docs, str(tmp_path), _path(name), end, length=64)
        read = token_files.read_token_files(files).toPandas().fillna({"key": 0}).sort_values("start")
        assert sorted(zip(read["key"].astype(int), read["ids"].map(bytes))) == want
        assert list(read["key"]) == sorted(read["key"])
        assert list(read["start"]) == [0, *np.cumsum(read["ids"].map(len) // 4)[:-1]]
        none = token_files.write_token_files(nothing, str(tmp_path), _path(name), end)
        assert token_files.read_token_files(none).collect() == []


def test_token_counts(docs, nothing):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=_path("piece_bpe_32k.model"))
    found = token_counts.counted(docs, _path("piece_bpe_32k.model")).collect()
    assert Counter(map(tuple, found)) == Counter((k, len((t or "").encode()), len(model.encode(t or ""))) for k, t in TEXTS)
    assert token_counts.counted(nothing, _path("piece_bpe_32k.model")).collect() == []


def _statistics(text):
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_quality(docs, nothing, spark):
    ratios = quality.fit(docs.withColumn("trusted", docs["doc_id"] == 1), "trusted")
    found = quality.judged(docs, ratios).collect()
    assert Counter((r["doc_id"], *r[1:6]) for r in found) == Counter((k, *_statistics(t or "")) for k, t in TEXTS)
    assert {r["doc_id"] for r in found if r["base_failed"]} == {5, 6, 7, 8, 9, 11}
    assert quality.filtered(docs, ratios).count() == sum(r["kept"] for r in found)
    assert not quality.fit(nothing.withColumn("trusted", nothing["doc_id"] == 1), "trusted").any()
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    texts = [(i, _sentence(i % 7, 200)) if i % 10 < 8 else (i, " | ".join(_sentence(i, 200).upper().split())) for i in range(200)]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    good = labels.where("doc_id % 10 < 8")
    scores = {r["doc_id"]: r["score"] for r in quality.judged(made, quality.fit_labelled(made, good)).collect()}
    # Held-out documents too: those from 100 on have no label.
    assert min(s for i, s in scores.items() if i % 10 < 8) > 0 > max(s for i, s in scores.items() if i % 10 >= 8)


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("a.example.net", "/", "block")]
    urls = [None, "", "x", "http://", "HTTP://NET/", "http://b.Example.net/en/1", "http://a.example.net/en/", "http://notexample.net/en/",
            "http://example.net?x", "https://é.org/fr/?q://z.net/", "http://x.org/FR/", "http://net-a.com/", "http://example.net./en/"]
    rows = spark.createDataFrame([(u, "old") for u in urls * 2], "url string, verdict string").repartition(5)
    found = {(r["url"], r["rule"], r["verdict"]) for r in url_rules.judged(rows, rules).collect()}
    want = set()
    for url in urls:
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host) :])[0], host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want.add((url, *(max(fits)[1:] if fits else (None, "allow"))))
    assert found == want and url_rules.judged(rows.limit(0), rules).collect() == []


def test_components(spark):
    draw = random.Random(2)
    pairs = [(draw.randint(0, 200), draw.randint(0, 200)) for _ in range(110)] + [(i, i + 1) for i in range(300, 340)]
    root = {n: n for p in pairs for n in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    found = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert {n: found.get(n, n) for n in root} == root


def test_vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((40, 16))
    near = [(base[i % 40] + draw.standard_normal(16) * 0.08).astype(np.float32).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0], near[0], near[0]]
    rows = list(enumerate(near + odd))
    found = {r["vec_id"]: r for r in vectors.linked(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block=64, window=32).collect()}
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j in unit if j != i and len(unit[j]) == len(unit[i]) and unit[i] @ unit[j] >= 0.95} for i in unit}
    assert len(found) == len(rows)
    assert all(found[i]["n_links"] <= len(links.get(i, ())) for i in found)
    assert sum(r["n_links"] for r in found.values()) >= 0.95 * sum(map(len, links.values()))
    assert found[len(near) + 8]["component_id"] == found[0]["component_id"] and found[305]["n_links"] == 1


def test_links_in_a_cluster_larger_than_a_block(spark):
    draw = np.random.default_rng(6)
    near = (draw.standard_normal(16) + draw.standard_normal((3000, 16)) * 0.15).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(near)], "vec_id long, embedding array<float>")
    unit = near.astype(float) / np.linalg.norm(near.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {r["vec_id"]: r["n_links"] for r in vectors.linked(rows, block=256, window=32).collect()}
    assert want.max() > 1000 and found == dict(enumerate(want.tolist()))


def test_vectors_of_an_empty_table_and_with_clashing_columns(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 7, 8), (2, [1.0, 2.01], 7, 8)], "vec_id long, embedding array<double>, block int, place int")
    found = vectors.linked(rows)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert vectors.linked(rows.where("false")).collect() == []


def test_more_rows_take_more_passes():
    passes = [vectors.passes_for(rows, 4096, 0.95, 0.01) for rows in (0, 4096, 10**5, 10**7, 10**9)]
    assert passes[:2] == [1, 1] and passes == sorted(passes) and 20 < passes[-1] < 40


def test_near_copies(docs, nothing):
    found = {r["doc_id"]: r["class_id"] for r in near_copies.classes(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9, 10: 10, 11: 11}
    kept = near_copies.distinct_documents(docs)
    assert kept.columns == docs.columns and Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 4, 5, 8, 9, None, 10, 10, 11])
    assert near_copies.classes(nothing).collect() == []


def test_copies_that_only_resemble_their_original(spark):
    # Invented texts: an original, and copies with four words replaced in places of their own.
    words, draw = _sentence(7, 200).split(), random.Random(8)
    texts = [" ".join(words)]
    for i in range(150):
        changed = {(50 * k + draw.randint(5, 44)): f"new{i}x{k}" for k in range(4)}
        texts.append(" ".join(changed.get(at, w) for at, w in enumerate(words)))
    assert near_copies.similarity(texts[0], texts[1]) >= 0.8 and not near_copies.similarity(texts[1], texts[2])
    order = draw.sample(range(len(texts)), len(texts))
    rows = spark.createDataFrame([(i, texts[t]) for i, t in enumerate(order)], "doc_id long, text string")
    found, original = {r["doc_id"]: r["class_id"] for r in near_copies.classes(rows).collect()}, order.index(0)
    alone = [i for i in found if found[i] != found[original]]
    assert len(alone) < 15
    # A copy can be found if it shares a key with the original.
    keys = {r["id"]: set(r["keys"]) for r in rows.withColumnRenamed("doc_id", "id").mapInArrow(near_copies._read, near_copies.READ).collect()}
    assert all(not keys[i] & keys[original] for i in alone)


def test_alignment_is_the_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(30):
        x, y = ([draw.randint(0, 5) for _ in range(draw.randint(1, 20))] for _ in range(2))
        table = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i, a in enumerate(x):
            for j, b in enumerate(y):
                table[i + 1][j + 1] = table[i][j] + 1 if a == b else max(table[i][j + 1], table[i + 1][j])
        assert near_copies._aligned(np.array(x), np.array(y), 25) == table[-1][-1]


def test_mixture(docs, nothing):
    found = mixture.mixed(docs, shards=3, block_words=50).collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((k, len(WORD.findall(t or ""))) for k, t in TEXTS)
    assert all(len(r["draws"]) <= 2 and all(0 <= d["shard"] < 3 for d in r["draws"]) for r in found)
    assert mixture.targets([10, 10, 80], [5, 2, 1], 1.5) == [20, 20, 110]
    again = mixture.mixed(docs.repartition(7), shards=3, block_words=50).collect()
    assert Counter(map(str, found)) == Counter(map(str, again)) and mixture.mixed(nothing).collect() == []
    mix = mixture.mixed(docs.where("doc_id < 10"), shards=3, block_words=50)
    rows = mixture.drawn(docs, mix).select("doc_id", F.spark_partition_id().alias("shard")).collect()
    assert Counter(map(tuple, rows)) == Counter((r["doc_id"], d["shard"]) for r in mix.collect() for d in r["draws"])
    dealt = mixture.split_quotas([100, 7, 0, 53], 5, 1)
    assert dealt.sum(axis=0).tolist() == [100, 7, 0, 53] and set(dealt.sum(axis=1)) == {32}


def test_licences(spark):
    mit = dict(licences.KNOWN[:1])["MIT"]
    rows = [(1, "The MIT Licence (MIT)\nCopyright (c) 2020 Somebody\n\n" + mit.upper()), (2, "Text.\nDistributed under the terms of the GNU GPL v3!"),
            (3, "It is not licensed under the MIT License."), (None, None), (4, "")]
    # The same licence, wrapped at every usual width.
    rows += [(w, f"Copyright 2021 The Authors\n{textwrap.fill(mit, w)}") for w in range(40, 100)]
    found = {r[0]: (r[1], r[2]) for r in licences.found(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {found.pop(w) == (["MIT"], True) for w in range(40, 100)} == {True}
    assert found == {1: (["MIT"], True), 2: (["GPL-3.0"], False), 3: ([], False), None: ([], False), 4: ([], False)}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_before_a_full_stop_or_comma(name):
    from tokenizers import Tokenizer

    from quotelake.llm.encoding import Encoder

    letters = [c for c in map(chr, range(0x30000)) if c.isalpha()]
    lines = ["".join(f" Ab{c}. {c}, x{c}" for c in letters[i : i + 50]) for i in range(0, len(letters), 50)]
    want = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(_path(name)).encode_batch(lines, add_special_tokens=False)]
    assert Encoder(_path(name), most=5000)(lines) == want
