"""Exact and near duplicates against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from docshelf.llm import near_dedup
from docshelf.llm.components import components
from docshelf.llm.exact_dedup import document_copies, exact_duplicates, without_exact_duplicates
from tests.llm.helpers import ODD, by_id, documents


def test_exact_groups(spark):
    rows = [(10, "a b"), (11, "ab"), (12, "a  b"), (13, "a  b "), (14, "abc"), (15, "b a"), (16, None), (17, " "), (18, "")]
    got = {i: (r.keep_id, r.group_size, r.kept) for i, r in by_id(exact_duplicates(documents(spark, rows))).items()}
    assert got == {10: (13, 4, False), 11: (13, 4, False), 12: (13, 4, False), 13: (13, 4, True), 14: (14, 1, True),
                   15: (15, 1, True), 16: (17, 3, False), 17: (17, 3, True), 18: (17, 3, False)}


def test_exact_same_length_and_beginning(spark):
    start = "x" * 200
    got = by_id(exact_duplicates(documents(spark, [(1, start + "a"), (2, start + "b"), (3, start + "a")])))
    assert [got[i].keep_id for i in (1, 2, 3)] == [1, 2, 1]


def test_exact_odd_rows(spark):
    docs = documents(spark, ODD)
    result = exact_duplicates(docs).collect()
    assert len(result) == len(ODD)
    assert {r.doc_id: r.keep_id for r in result} == {1: 3, 2: 3, 3: 3, 4: 5, 5: 5, 6: 6, 7: 7, None: None}
    assert sum(r.kept for r in result) == 5
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 5, 6, 7]
    assert exact_duplicates(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in [None, "", " \n", "One", "one two three", "A b C d", "É b c d e É", "x\x1cy z " * 40, "a b c d " * 9]:
        assert near_dedup.fingerprint(text) == plain_fingerprint(text)


def plain_components(nodes, pairs):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def clustered_prints(count, seed):
    """Fingerprints of which many lie a few bits from others."""
    rng, prints = random.Random(seed), []
    for _ in range(count):
        value = rng.choice(prints) if prints and rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(7)):
            value ^= 1 << rng.randrange(64)
        prints.append(value)
    return sorted(set(prints))


def test_bit_sliced_comparison_finds_every_pair():
    for radius in (0, 3, 4, 7):
        prints = np.array(clustered_prints(400, radius), dtype=np.uint64)
        ends = np.where(np.arange(len(prints)) < 130, 130, len(prints))  # two buckets
        got = {(int(i), int(j)) for a, b in near_dedup.within_radius(prints, np.arange(len(prints)), ends, radius)
               for i, j in zip(a, b)}
        assert got == {(i, j) for i in range(len(prints)) for j in range(i + 1, ends[i])
                       if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_links_with_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BUCKET_ROWS", 16)
    prints = clustered_prints(500, 5)
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)],
                                  "fingerprint long, node long")
    links = [(r.a, r.b) for r in near_dedup.links_of(table).collect()]
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert plain_components(range(len(prints)), links) == plain_components(range(len(prints)), near)


def test_components(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    pairs = chain + [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(200, i) for i in range(201, 260)]
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    nodes = {n for a, b in pairs if a != b for n in (a, b)}
    assert got == plain_components(nodes, [p for p in pairs if p[0] != p[1]])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_odd_rows(spark):
    docs = documents(spark, ODD)
    result = near_dedup.near_duplicates(docs)
    assert result.count() == len(ODD)
    got = by_id(result)
    assert [got[i].component_id for i in (1, 2, 3, 4, 5)] == [1, 1, 1, 4, 4] and got[None].component_id is None
    assert got[2].fingerprint == "0" * 16
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 6, 7, None}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


#: Repeated rows, two texts under one id, rows without an id, and copies among all of them.
REPEATED = [(1, "one text here"), (1, "one text here"), (2, "one text here"), (2, "a text of its own"), (None, "no id"),
            (None, "no  id"), (None, "one text here")]


def test_query_has_a_row_for_every_row(spark, tmp_path):
    documents(spark, REPEATED).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_copies(spark, str(tmp_path)).collect()
    digest = {t: hashlib.sha256("".join(t.split()).encode()).hexdigest() for _, t in REPEATED}
    assert sorted((r.doc_id or 0, r.text_sha256) for r in rows) == sorted((i or 0, digest[t]) for i, t in REPEATED)
    assert sum(r.kept for r in rows) == 3
    assert {(r.text_sha256, r.keep_id, r.group_size) for r in rows} == {
        (digest["one text here"], 1, 4), (digest["a text of its own"], 2, 1), (digest["no id"], None, 2)}


@pytest.mark.parametrize("stored", [True, False])
@pytest.mark.parametrize("keep_one", [without_exact_duplicates, near_dedup.without_near_duplicates])
def test_filters_decide_by_row(spark, tmp_path, keep_one, stored):
    docs = documents(spark, REPEATED)
    if stored:
        docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, "".join(r.text.split())) for r in kept.collect()) == [
        (0, "noid"), (1, "onetexthere"), (2, "atextofitsown")]
