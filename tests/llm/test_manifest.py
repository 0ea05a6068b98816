"""The dataset manifest against a plain version that hashes every tree anew."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from docshelf.llm import manifest
from tests.llm.helpers import ODD, documents


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = [None if v is None else str(v) for v in row]
    return digest("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def plain_root(nodes, at=None):
    """The root of a tree, and the siblings on the way up from node ``at``."""
    siblings = []
    while len(nodes) > 1:
        if at is not None:
            first = at // 16 * 16
            siblings += nodes[first:at] + nodes[at + 1:first + 16]
            at //= 16
        nodes = [digest(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def plain_manifest(rows):
    """Results of the query for ``rows`` (doc_id, source, lang, n_chars, text) by id."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {name: [plain_leaf(r) for r in groups[name]] for name in names}
    subroots = [plain_root(leaves[name])[0] for name in names]
    found = {}
    for number, name in enumerate(names):
        for at, row in enumerate(groups[name]):
            root, top = plain_root(subroots, number)
            siblings = plain_root(leaves[name], at)[1] + top
            text = row[4]
            if text is not None and crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            changed = leaves[name][:at] + [plain_leaf((*row[:4], text))] + leaves[name][at + 1:]
            folded = plain_root(subroots[:number] + [plain_root(changed)[0]] + subroots[number + 1:])[0]
            found[row[0]] = (leaves[name][at], subroots[number], root, digest(siblings), folded, folded == root)
    return found


def table(tmp_path, spark, rows):
    docs = spark.createDataFrame([(i, t, lang, source, n) for i, source, lang, n, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("levels", [1, 3])
def test_query_matches_plain_trees(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "INNER_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 16**levels)
    sizes = {"many": 300, "full": 256, "run": 16, "over": 17, "one": 1, None: 3, "É": 2, "": 2}
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            i += 1
            rows.append((i * 37 % 1009, source, None if i % 7 == 0 else "en", i, None if i % 11 == 0 else f"Text {i} ÀB"))
    got = {r.doc_id: tuple(r)[1:] for r in manifest.document_manifest(spark, table(tmp_path, spark, rows)).collect()}
    assert got == plain_manifest(rows)
    assert {r[-1] for r in got.values()} == {True, False}


def test_more_groups_than_one_parent_holds(spark, tmp_path):
    rows = [(i, f"site {i % 40}", "en", 1, "Words") for i in range(100)]
    got = {r.doc_id: tuple(r)[1:] for r in manifest.document_manifest(spark, table(tmp_path, spark, rows)).collect()}
    assert got == plain_manifest(rows)


def test_single_document_is_its_own_root(spark, tmp_path):
    row = manifest.document_manifest(spark, table(tmp_path, spark, [(1, "s", "en", 3, "low")])).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == digest([])


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    rows = manifest.merkle_manifest(docs).collect()
    assert sorted((r.doc_id or 0) for r in rows) == sorted((i or 0) for i, _ in ODD)
    assert all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    again = manifest.merkle_manifest(docs.repartition(5)).first()
    assert again.root == rows[0].root
    assert manifest.merkle_manifest(docs.limit(0)).count() == 0
