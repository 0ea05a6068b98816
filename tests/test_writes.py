"""Keyed writes compared with a small dictionary model on random batches built here.

The batches are made up for the test: one hot id, ids without rows in the
target, rows without ids, exact copies of rows, null fields and versions
that go down as well as up.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from docshelf.operators import scripts as S
from docshelf.operators import writes as W

FIELDS = ["name", "plays"]
TARGET_SCHEMA = "_id string, _version bigint, name string, plays bigint, tags array<string>, note string"
BATCH_SCHEMA = "seq bigint, doc_id string, name string, plays bigint, tags array<string>, version bigint"


def make(seed: int):
    rnd = random.Random(seed)
    target = [(str(i), rnd.randint(1, 3), f"t{i}", rnd.choice([None, 5, 7]), rnd.choice([None, [], ["a", "b"]]),
               f"note{i}") for i in range(8)]
    batch = []
    for seq in range(1, 60):
        doc = rnd.choice(["0"] * 6 + [str(i) for i in range(12)] + [None])
        batch.append((seq, doc, rnd.choice([None, f"n{seq}"]), rnd.choice([None, rnd.randint(0, 9)]),
                      rnd.choice([None, ["b", "c"], ["Z"]]), rnd.choice([None, rnd.randint(0, 40)])))
    batch += [r for r in batch if r[0] % 7 == 0]
    rnd.shuffle(batch)
    return target, batch


def frames(spark, seed):
    target, batch = make(seed)
    return target, batch, spark.createDataFrame(target, TARGET_SCHEMA), spark.createDataFrame(batch, BATCH_SCHEMA)


def rows_by_id(df):
    return {r["_id"]: r.asDict() for r in df.collect()}


def distinct_sorted(batch):
    return sorted({r[0]: r for r in batch}.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_upsert_matches_model(spark, seed):
    target, batch, t, b = frames(spark, seed)
    out, rejected = W.upsert_write(t, b, FIELDS)
    model = {r[0]: {"_id": r[0], "_version": r[1], "name": r[2], "plays": r[3], "tags": r[4], "note": r[5]} for r in target}
    for seq, doc, name, plays, _, _ in distinct_sorted(batch):
        if doc is None:
            continue
        d = model.setdefault(doc, {"_id": doc, "_version": 0, "name": None, "plays": None, "tags": None, "note": None})
        d.update(name=name, plays=plays, _version=d["_version"] + 1)
    assert rows_by_id(out) == model
    assert sorted(r.seq for r in rejected.collect()) == sorted(r[0] for r in distinct_sorted(batch) if r[1] is None)


@pytest.mark.parametrize("seed", [3, 4])
def test_index_matches_model_and_is_repeatable(spark, seed):
    target, batch, t, b = frames(spark, seed)
    out, _ = W.index_write(t, b, FIELDS)
    model = {r[0]: {"_id": r[0], "_version": r[1], "name": r[2], "plays": r[3], "tags": r[4], "note": r[5]} for r in target}
    loose = []
    for seq, doc, name, plays, _, _ in distinct_sorted(batch):
        if doc is None:
            loose.append((name, plays))
            continue
        old = model.get(doc, {"_version": 0})
        model[doc] = {"_id": doc, "_version": old["_version"] + 1, "name": name, "plays": plays, "tags": None, "note": None}
    got = rows_by_id(out)
    generated = {k: v for k, v in got.items() if k not in model}
    assert {k: v for k, v in got.items() if k in model} == model
    assert sorted((v["name"] or "", v["plays"] or -1) for v in generated.values()) == sorted(
        (n or "", p or -1) for n, p in loose)
    again, _ = W.index_write(t, b, FIELDS)
    assert sorted(rows_by_id(again)) == sorted(got)


@pytest.mark.parametrize("seed", [5, 6])
def test_create_and_update(spark, seed):
    target, batch, t, b = frames(spark, seed)
    stored = {r[0] for r in target}
    _, outcomes, _ = W.create_write(t, b, FIELDS)
    seen, want = set(), {}
    for seq, doc, *_ in distinct_sorted(batch):
        if doc is None or (doc not in stored and doc not in seen):
            want[seq] = "created"
        else:
            want[seq] = "exists"
        if doc is not None:
            seen.add(doc)
    assert {r.seq: r.outcome for r in outcomes.collect()} == want
    updated, rejected = W.update_write(t, b, FIELDS)
    assert set(rows_by_id(updated)) == stored
    reasons = {r.seq: r.reason for r in rejected.collect()}
    for seq, doc, *_ in distinct_sorted(batch):
        if doc is None:
            assert reasons[seq] == "no_id"
        elif doc not in stored:
            assert reasons[seq] == "document_missing"
        else:
            assert seq not in reasons


@pytest.mark.parametrize("seed", [7, 8])
def test_versioned_matches_sequential_model(spark, seed):
    target, batch, t, b = frames(spark, seed)
    out, rejected = W.versioned_write(t, b, FIELDS)
    model = {r[0]: {"_id": r[0], "_version": r[1], "name": r[2], "plays": r[3], "tags": r[4], "note": r[5]} for r in target}
    reasons = {}
    for seq, doc, name, plays, _, version in distinct_sorted(batch):
        if doc is None:
            reasons[seq] = "no_id"
        elif version is None:
            reasons[seq] = "no_version"
        elif version > model.get(doc, {"_version": 0})["_version"]:
            model[doc] = {"_id": doc, "_version": version, "name": name, "plays": plays, "tags": None, "note": None}
        else:
            reasons[seq] = "version_conflict"
    assert rows_by_id(out) == model
    assert {r.seq: r.reason for r in rejected.collect()} == reasons


def test_running_max_segments_agree(spark):
    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 5)}", s, rnd.randint(0, 100)) for s in range(500)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    got = {r.o: r._prev_max for r in W.running_max_before(df, "k", "o", "v", segment=16).collect()}
    best = {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        assert got[o] == best.get(k)
        best[k] = max(best.get(k, v), v)


@pytest.mark.parametrize("seed", [9])
def test_scripts_match_model(spark, seed):
    target, batch, t, b = frames(spark, seed)
    out, _ = S.counter_upsert(t, b, "plays", F.col("plays"), insert_fields=["name"])
    model = {r[0]: {"_version": r[1], "plays": r[3], "name": r[2]} for r in target}
    for seq, doc, name, plays, _, _ in distinct_sorted(batch):
        if doc is None or plays is None:
            continue
        if doc in model:
            d = model[doc]
            d["plays"] = (d["plays"] or 0) + plays if d.get("_touched") or doc in {r[0] for r in target} else d["plays"] + plays
            d["_version"] += 1
        else:
            model[doc] = {"_version": 1, "plays": plays, "name": name, "_touched": True}
    got = {r["_id"]: {"_version": r["_version"], "plays": r["plays"], "name": r["name"]} for r in out.collect()}
    assert got == {k: {x: v[x] for x in ("_version", "plays", "name")} for k, v in model.items()}
    tags, _ = S.set_union_update(t, b, "tags", F.col("tags"))
    counts = {}
    union = {r[0]: set(x for x in (r[4] or []) if x is not None) for r in target}
    for seq, doc, _, _, tg, _ in distinct_sorted(batch):
        if doc in union:
            counts[doc] = counts.get(doc, 0) + 1
            union[doc] |= set(tg or [])
    for r in tags.collect():
        stored = next(x for x in target if x[0] == r["_id"])
        assert r["_version"] == stored[1] + counts.get(r["_id"], 0)
        if counts.get(r["_id"]) or stored[4] is not None:
            assert r["tags"] == sorted(union[r["_id"]])
        else:
            assert r["tags"] is None


def test_bind_params(spark):
    df = spark.createDataFrame([(1, 5, "x"), (2, None, None)], "seq long, plays long, media_type string")
    rows = df.select(S.bind_params("delta:plays, tag:media_type, boost:<-2>").alias("p"),
                     S.bind_params("", fixed_json='{"boost": 5}').alias("f")).collect()
    import json

    assert [json.loads(r.p) for r in rows] == [{"delta": 5, "tag": "x", "boost": -2},
                                               {"delta": None, "tag": None, "boost": -2}]
    assert all(json.loads(r.f) == {"boost": 5} for r in rows)


@pytest.mark.parametrize("replace_whole", [True, False])
def test_small_batch_merge_equals_default(spark, replace_whole):
    _, _, t, b = frames(spark, 12)
    reduced = W.reduce_by_id(b, "doc_id", "seq", FIELDS)
    meta = {"note": F.lit("x")}
    default = W._merge(t, reduced, FIELDS, "full_outer", replace_whole, meta)
    small = W._merge(t, reduced, FIELDS, "full_outer", replace_whole, meta, small_batch=True)
    assert rows_by_id(default) == rows_by_id(small)
