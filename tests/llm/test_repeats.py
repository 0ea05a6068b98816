"""Repeated passages against a plain count of all strings of 200 bytes."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from docshelf.llm import repeats
from tests.llm.helpers import ODD, documents


def plain(texts):
    """n_bytes, n_removed, n_spans and digest of the rest, for every text."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    found = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - 199):
            if counts[d[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        found.append((len(d), sum(gone), spans, sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return found


def repetitive(rng, count):
    """Texts with shared passages of all lengths around 200 bytes, edited copies, and periodic parts."""
    def prose(words):
        return " ".join("".join(rng.choices("abcdefghijkmnoprstuvé", k=rng.randint(2, 9))) for _ in range(words))

    shared = [prose(rng.randint(25, 90)) for _ in range(6)] + ["x" * 260, "ab " * 120]
    texts = []
    for _ in range(count):
        parts = [prose(rng.randint(1, 60)) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(shared)
            start = rng.randrange(60)
            parts.insert(rng.randrange(len(parts) + 1), part[start:start + rng.randint(150, 700)])
        texts.append("".join(parts))
    for text in rng.choices(texts, k=count // 4):
        at = rng.randrange(len(text))
        texts.append(text[:at] + rng.choice(["", "!", "new"]) + text[at:])
    return texts


@pytest.mark.parametrize("seed", range(4))
def test_order_of_dictionary_and_parse_finds_repeated_places(seed):
    data = "".join(repetitive(random.Random(seed), 12)).encode()
    places = np.array([i for i in range(len(data) - 199) if i % 50 < 40])
    counts = Counter(data[i:i + 200] for i in places)
    got = repeats.repeated_places(np.frombuffer(data, dtype=np.uint8), places)
    assert got.tolist() == [counts[data[i:i + 200]] > 1 for i in places]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_query_matches_plain_count(spark, tmp_path, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "SLICE", 3000)
    texts = repetitive(random.Random(crowd), 60) + [None, "", "short"] + ["same " * 50] * 2
    rows = list(enumerate(texts))
    folder = str(tmp_path / "documents.parquet")
    documents(spark, rows).repartition(4).write.parquet(folder)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(plain(texts)))


def test_odd_rows(spark):
    docs = documents(spark, ODD + [(None, "copied " * 40), (8, "copied " * 40)])
    rows = repeats.without_repeats(docs).collect()
    assert len(rows) == len(ODD) + 2
    assert {r.doc_id: len(r.kept) for r in rows if r.n_bytes >= 200} == {6: 0, None: 0, 8: 0}
    assert repeats.without_repeats(docs.limit(0)).count() == 0
