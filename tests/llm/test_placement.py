"""Packing and sharding: exact round trips, sizes and unbroken numbering."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docshelf.llm import packing, sharding
from tests.llm.helpers import ODD, documents

TEXTS = ["Été 12ª it's", "<|endoftext|> x", "ΣΑΣ İx", "a\x1cb\x07 \xa0y\x85z", "'SS 'T '''re", "", "don't STOP!! \U0001f600 é"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.vocabulary())


def test_words_encode_like_whole_texts(tokenizer):
    encoder = packing.Encoder(packing.vocabulary())
    for text in TEXTS:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_cut_covers_every_length():
    for n in [*range(1, 9000, 7), 4095, 4096, 4097]:
        lengths = packing.cut(n)
        assert sum(lengths) == n and all(0 < x <= 4096 for x in lengths)


def test_packing_round_trip(spark, tokenizer):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["tree", "House", "über", "12"], k=rng.randrange(1, 5000)))) for i in range(60)]
    rows += [(100 + i, t) for i, t in enumerate(TEXTS)]
    pieces = packing.pack(documents(spark, rows), packing.vocabulary()).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        whole[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and len(p.ids) == p.length
    for i, text in rows:
        own = sorted(whole[i], key=lambda p: p.start)
        assert [x for p in own for x in p.ids] == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert own[-1].offset + own[-1].length <= 4096
    assert sum(p.length for p in pieces) / (4096 * len(sequences)) > 0.95


def test_packing_odd_rows(spark):
    docs = documents(spark, ODD)
    pieces = packing.pack(docs, packing.vocabulary(), with_ids=False)
    assert pieces.agg(F.count_if(F.col("start") == 0)).first()[0] == len(ODD)
    assert {r.doc_tokens for r in pieces.filter("doc_id IN (1, 2, 3)").collect()} == {1}
    assert packing.pack(docs.limit(0), packing.vocabulary()).count() == 0


def shards_of(df):
    sizes, groups = defaultdict(list), defaultdict(set)
    for r in df.collect():
        sizes[r["shard"]].append(r.slot)
        groups[r.text].add(r["shard"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in sizes.values())
    return {s: len(slots) for s, slots in sizes.items()}, groups


def test_shards_keep_groups_together(spark):
    rng = random.Random(4)
    rows = [(i, f"t{rng.randrange(150)}" if i % 3 else f"own {i}") for i in range(1001)]
    docs = documents(spark, rows)
    sizes, groups = shards_of(sharding.assign_shards(docs, F.array("text")))
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(len(s) > 1 for s in groups.values()) <= 8


def test_group_larger_than_a_shard(spark):
    docs = documents(spark, [(i, "copy" if i < 400 else f"own {i}") for i in range(1200)])
    sizes, groups = shards_of(sharding.assign_shards(docs, F.array("text")))
    assert set(sizes.values()) == {150}
    assert len(groups["copy"]) <= 4


def test_one_large_group_among_many_pairs(spark):
    docs = documents(spark, [(i, "copy" if i < 800 else f"pair {i // 2}") for i in range(2400)])
    sizes, groups = shards_of(sharding.assign_shards(docs, F.array("text")))
    assert set(sizes.values()) == {300} and len(groups.pop("copy")) <= 4
    assert sum(len(s) > 1 for s in groups.values()) <= 7  # one for each border between shards


def test_documents_with_several_links(spark):
    rows = [(i, f"t{i}") for i in range(160)]  # sixteen rings of ten documents, linked to their neighbours
    ring = F.expr("doc_id div 10 * 100")
    links = F.array(ring + F.col("doc_id") % 10, ring + (F.col("doc_id") + 1) % 10)
    placed = sharding.assign_shards(documents(spark, rows), links, shards=4).collect()
    shard = {r.doc_id: r["shard"] for r in placed}
    cut = sum(shard[i] != shard[i - i % 10 + (i + 1) % 10] for i in shard)
    assert sorted(list(shard.values()).count(s) for s in range(4)) == [40] * 4
    assert cut < 0.5 * len(shard)  # three quarters would be cut at random


def test_sharding_odd_rows(spark):
    docs = documents(spark, ODD)
    placed = sharding.assign_shards(docs, F.array("text"), shards=3)
    assert sorted(r["count"] for r in placed.groupBy("shard").count().collect()) == [3, 3, 3]
    assert sharding.assign_shards(docs.limit(0), F.array("text")).count() == 0
