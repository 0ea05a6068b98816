"""Metadata of rows, and JSON values as they were written."""

from __future__ import annotations

from pyspark.sql import functions as F

from docshelf.functions import json as J
from docshelf.operators import routing


def test_rows_without_needed_metadata_are_rejected(spark):
    rows = spark.createDataFrame([(1, "a", "p"), (2, None, "p"), (3, "c", None), (4, None, None)], "n int, id string, up string")
    ok, rejected = routing.split_assigned(routing.assign_metadata(rows, _id="id", _parent="up", _type="<song>"), "_id", "_parent")
    assert [(r.n, r["_type"]) for r in ok.collect()] == [(1, "song")] and ok.columns == [*rows.columns, "_id", "_parent", "_type"]
    assert {(r.n, r.reason) for r in rejected.collect()} == {(2, "missing_id"), (3, "missing_parent"), (4, "missing_id")}


def test_numbers_keep_their_text(spark):
    texts = ['{"a": {"b": 1.50}}', '{"x1": "2.50 \\" 3", "a": {"b": -5.00}, "c": [1]}', '{"a": {"b": 1e3}}', '{"a": {"b": 12345678901234567890123}}', '{"a": 1.0}']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", J.number_at("t", "a", "b").alias("v"))
    assert [r.v for r in got.orderBy(F.col("i")).collect()] == ["1.50", "-5.00", "1e3", "12345678901234567890123", None]
