"""Jobs that die or meet changed input, and the layout and readability of what they write."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docshelf import session
from docshelf.functions import json as J
from docshelf.operators import documents as O
from docshelf.operators import writes as W
from docshelf.plans import writes
from docshelf.sources import collections as C
from docshelf.sources import store
from tests.compare import norm


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.fixture()
def own_tables(data_dir):
    """A copy of the small tables of a write, which a test may add to."""
    work = tempfile.mkdtemp(prefix="docshelf-recovery-")
    for name in ("doc_writes", "collection_docs"):
        shutil.copyfile(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(work, f"{name}.parquet"))
    return work


def test_batches_follow_changed_input(spark, own_tables):
    first = rows(writes.apply_batches_in_order(spark, own_tables))
    assert rows(writes.apply_batches_in_order(spark, own_tables)) == first
    path = os.path.join(own_tables, "doc_writes.parquet")
    table = pq.read_table(path)
    keep = table.column("batch_no").to_numpy() <= 20
    pq.write_table(table.filter(keep), path)
    changed = rows(writes.apply_batches_in_order(spark, own_tables))
    assert [r[0] for r in changed] == [r[0] for r in first if r[0] <= 20]


def test_folder_names_follow_files(spark):
    path = tempfile.mkdtemp(prefix="docshelf-input-")
    before = session.stable_folder(spark, "job", path)
    assert session.stable_folder(spark, "job", path) == before
    with open(os.path.join(path, "more"), "w") as f:
        f.write("x")
    assert session.stable_folder(spark, "job", path) != before


def test_files_follow_the_size_of_the_data(spark):
    path = tempfile.mkdtemp(prefix="docshelf-layout-") + "/out"
    docs = spark.range(20_000, numPartitions=16).withColumn("_index", F.concat(F.lit("i"), F.col("id") % 10))
    store.by_partition(docs, ["_index"]).write.partitionBy("_index").parquet(path)
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names) <= 20


def test_versioned_documents_are_found_by_name(spark, tables):
    target = writes.artist_target(spark, tables)
    docs, _ = W.versioned_write(target, writes.artist_batch(spark, tables), W.ARTIST_FIELDS, meta=writes.artist_meta())
    assert docs.count() == docs.where("_index = 'music_2024' AND _type = 'artists'").count() > target.count()


@pytest.mark.parametrize("kind", ["external", "external_gte", "force"])
def test_version_types(spark, kind):
    target = spark.createDataFrame([("a", 5, "old")], "_id string, _version bigint, name string")
    batch = spark.createDataFrame([(1, "a", 5, "one"), (2, "a", 7, "two"), (3, "a", 7, "three"), (4, "a", 6, "four"),
                                   (5, "b", 1, "new")], "seq bigint, doc_id string, version bigint, name string")
    docs, rejected = W.versioned_write(target, batch, ["name"], version_type=kind)
    want = {"external": ("two", 7, [1, 3, 4]), "external_gte": ("three", 7, [4]), "force": ("four", 6, [])}[kind]
    got = {r._id: r for r in docs.collect()}
    assert (got["a"].name, got["a"]._version, sorted(r.seq for r in rejected.collect())) == want
    assert got["b"].name == "new"


def test_missing_collection_fails_by_default(spark, tables):
    with pytest.raises(C.MissingCollectionError, match="nope"):
        C.read_resource(spark, tables, "music_2024,nope/artists")
    assert C.read_resource(spark, tables, "nope/artists", missing_as_empty=True).count() == 0
    assert C.read_resource(spark, tables, "nope*/artists").count() == 0


def test_exactly_one_json_value(spark):
    texts = {'{"a":5.0}': '{"a":5.0}', '{"a":5}': '{"a":5}', '{"a":1} junk': None, '{"a":1}{"b":2}': None,
             '{"a":1},{"b":2}': None, "": None, ' {"s":"x 5.0, \\" 7.0"} ': '{"s":"x 5.0, \\" 7.0"}',
             "[10.0,-4.00,2.5]": "[10.0,-4.0,2.5]"}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.to_json(J.parse("t")).alias("v"))
    assert {r.t: r.v for r in df.collect()} == texts


def test_fractions_are_cut_not_rounded(spark):
    df = spark.createDataFrame([("1.9999999",), ("-1.9999999",)], "t string")
    assert [r[0] for r in df.select(O.coerce_long(J.parse("t"), fractions=True)[0]).collect()] == [1, -1]


def test_mapping_of_a_deep_document(spark):
    df = spark.createDataFrame([('{"a":' * 80 + "1" + "}" * 80, 1)], "t string, i int").withColumn("v", J.parse("t"))
    assert O.infer_mapping(df, F.col("v"), ["i"]).count() == 80
