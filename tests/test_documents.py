"""JSON typing, paths, dates, geo and bulk logs on small rows built here (odd rows on purpose)."""

from __future__ import annotations

import base64
import datetime as dt
import json

from pyspark.sql import functions as F

from docshelf.functions import dates as D
from docshelf.functions import json as J
from docshelf.operators import documents as O
from docshelf.operators import ingest as I


def lines(spark, bodies):
    rows = [(f"f{i // 3}", i, b, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, body string, received_at timestamp")


def test_json_paths_absent_null_value(spark):
    df = spark.createDataFrame([('{"a": {"b": 1}, "n": null, "arr": [{"b": 2}], "@id": "x y"}',)], "body string")
    df = df.withColumn("v", J.parse("body"))
    got = {}
    for p in ["a.b", "n", "arr.b", "missing", "@id", "a"]:
        st, val = O.path_state(J.get("v", *p.split(".")))
        got[p] = tuple(df.select(st, val).first())
    assert got == {"a.b": ("value", "1"), "n": ("null", None), "arr.b": ("absent", None),
                   "missing": ("absent", None), "@id": ("value", "x y"), "a": ("value", '{"b":1}')}


def test_coercions(spark):
    # Made up for the test: numbers and booleans as strings, and broken base64.
    good = base64.b64encode(b"hi").decode()
    bodies = [{"number": "735", "available": "TRUE", "payload": good}, {"number": "12abc", "available": "yes"},
              {"number": "null"}, {"number": -4, "available": False, "payload": "%%"}, {"number": "", "available": ""},
              {"number": 1.5}]
    df = lines(spark, [json.dumps(b) for b in bodies]).withColumn("v", J.parse("body"))
    n, nb = O.coerce_long(J.get("v", "number"))
    a, ab = O.coerce_boolean(J.get("v", "available"))
    p, pb = O.coerce_binary(J.get("v", "payload"))
    rows = df.orderBy("line_no").select(n, nb, a, ab, p, pb).collect()
    assert [tuple(r[:4]) for r in rows] == [(735, False, True, False), (None, True, False, False),
                                            (None, True, None, False), (-4, False, False, False),
                                            (None, False, None, False), (None, True, None, False)]
    assert bytes(rows[0][4]) == b"hi" and rows[3][5] is True


def test_dates(spark):
    vals = ['"2024-02-29"', '"2024-03-01T01:08:01.699Z"', '"2024-03-01T02:00:00+01:00"', "1407239910771", '"1969-08-20"',
            '"1407239910771"', '""', '"soon"', "null"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(O.coerce_date(J.parse("t"))[0]).collect()]
    utc = dt.datetime
    assert got[:5] == [utc(2024, 2, 29), utc(2024, 3, 1, 1, 8, 1, 699000), utc(2024, 3, 1, 1), utc(2014, 8, 5, 11, 58, 30, 771000),
                       utc(1969, 8, 20)]
    assert got[5:] == [None, None, None, None]
    ts = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59, 500000),), (dt.datetime(2024, 1, 1),)], "ts timestamp")
    out = ts.select(D.epoch_millis("ts"), D.iso_millis("ts")).collect()
    assert [tuple(r) for r in out] == [(-500, "1969-12-31T23:59:59.500Z"), (1704067200000, "2024-01-01T00:00:00Z")]


def test_ttl(spark):
    df = spark.createDataFrame([("1d",), ("90s",), ("12h",), ("forever",), ("2 w",), (None,)], "ttl string")
    got = [tuple(r) for r in df.select(D.ttl_micros("ttl"), D.valid_ttl("ttl")).collect()]
    assert got == [(86_400_000_000, True), (90_000_000, True), (43_200_000_000, True), (None, False), (None, False),
                   (None, True)]


def test_fields_as_array(spark):
    df = spark.createDataFrame([('{"tags": "soul"}',), ('{"tags": [1557, "mixed"]}',), ('{}',), ('{"tags": null}',)],
                               "body string").withColumn("v", J.parse("body"))
    assert [r[0] for r in df.select(O.string_array(J.get("v", "tags"))).collect()] == [["soul"], ["1557", "mixed"], None, None]


def test_conform_and_rejects(spark):
    # Made up for the test: values that cannot take their mapped type.
    bodies = ['{"n": "7", "b": "True", "o": {"u": 5}}', '{"n": 2.9, "o": {"u": "x"}}', '{"n": "x1"}', '{"o": "flat"}']
    df = lines(spark, bodies).withColumn("v", J.parse("body"))
    out = O.conform(df, F.col("v"), [("n", "long"), ("b", "boolean"), ("o", "object"), ("o.u", "string")])
    rows = out.orderBy("line_no").select("n", "b", "o", "_failed", "_failed_raw").collect()
    assert [tuple(r[:2]) for r in rows[:2]] == [(7, True), (2, None)]
    assert rows[0]["o"].asDict() == {"u": "5"}
    assert [(r["_failed"], r["_failed_raw"]) for r in rows] == [(None, None), (None, None), ("n", "x1"), ("o", "flat")]


def test_infer_mapping(spark):
    bodies = ['{"a": 1, "d": "2024-01-01", "m": [1, "w"], "o": {"x": 1.5}}', '{"a": 2.5, "d": "text", "o": [{"x": 2}]}']
    df = lines(spark, bodies).withColumn("v", J.parse("body"))
    result = O.infer_mapping(df, F.col("v"), ["received_at", "file_name", "line_no"])
    got = {r.path: (r.field_type, r.conflict) for r in result.collect()}
    assert got == {"a": ("double", False), "d": ("string", False), "m": ("long", True), "o": ("object", False),
                   "o.x": ("double", False)}


def test_ingest_last_line_wins(spark):
    # Made up for the test, including a line that is deliberately not JSON.
    bodies = ['{"@id": "a", "@timestamp": "2024-03-01T10:00:00Z", "k": 1}', '{"@id": "a", "@timestamp": 1709287200000, "k": 2}',
              'not json', '{"@id": "  ", "@timestamp": "2024-03-01"}', '{"@timestamp": "2024-03-02"}', '{"@id": 7}']
    docs, quarantine = I.ingest(lines(spark, bodies))
    got = {(r._index, r._id): json.loads(r.body).get("k") for r in docs.collect() if not r._id.startswith("auto-")}
    assert got == {("ingest-2024.03.01", "a"): 2}
    assert docs.where(F.col("_id").startswith("auto-")).count() == 1
    assert sorted((r.line_no, r.reason) for r in quarantine.collect()) == [(2, "not_json"), (3, "bad_id"), (5, "bad_timestamp")]


def test_tuples_bags_and_write_converters(spark):
    df = spark.createDataFrame([(1, "a", None, [(1, "x"), (2, None)])],
                               "n int, s string, z string, bag array<struct<k:int,v:string>>")
    row = df.select(J.tuple_json(["s", "n", "z"]), J.tuple_json(["s", "n", "z"], named=False),
                    J.bag_json("bag", ["k", "v"]), J.bag_json("bag", ["k", "v"], named=False),
                    J.rows_to_json({"s": F.col("s"), "n": F.col("n")}, {"s": F.upper})).first()
    assert json.loads(row[0]) == {"s": "a", "n": 1, "z": None}
    assert json.loads(row[1]) == ["a", 1, None]
    assert json.loads(row[2]) == [{"k": 1, "v": "x"}, {"k": 2, "v": None}]
    assert json.loads(row[3]) == [[1, "x"], [2, None]]
    assert json.loads(row[4]) == {"s": "A", "n": 1}


def test_query_and_filters(spark):
    from docshelf.functions import predicates as P

    df = spark.createDataFrame([(1, "night owl"), (2, "day"), (3, None)], "id int, d string")
    assert [r.id for r in df.where(P.query_and_filters(P.match("d", "night"), F.col("id") < 5)).collect()] == [1]
    assert df.where(P.query_and_filters(None)).count() == 3


def test_user_converters_replace_builtin_conversions(spark):
    from pyspark.sql import functions as F

    # Made up for the test: values the built-in conversion rejects or reads differently.
    bodies = ['{"available": "yes", "price": "$1,200.50", "number": "7"}', '{"available": "no", "price": 3}']
    df = lines(spark, bodies).withColumn("v", J.parse("body"))
    mapping = [("available", "boolean"), ("number", "long"), ("price", "double")]
    builtin = df.transform(lambda d: O.conform(d, F.col("v"), mapping)).orderBy("line_no").collect()
    assert [(r.available, r.price, r._failed) for r in builtin] == [(False, None, "price"), (False, 3.0, None)]

    def price(x):
        value = F.regexp_replace(J.as_string(x), r"[^0-9.\-]", "").try_cast("double")
        return value, F.lit(False)

    def available(x):
        return F.lower(x.s).isin("yes", "true"), F.lit(False)

    custom = df.transform(lambda d: O.conform(d, F.col("v"), mapping, {"price": price, "available": available}))
    rows = custom.orderBy("line_no").collect()
    assert [(r.available, r.price, r.number, r._failed) for r in rows] == [(True, 1200.5, 7, None), (False, 3.0, None, None)]


def test_user_routing_code(spark):
    from pyspark.sql import functions as F

    from docshelf.operators import routing as R

    df = spark.createDataFrame([(" Music ", "a"), ("", "b"), (None, "c")], "media_type string, doc_id string")
    media = F.lower(F.trim("media_type"))
    target = R.route("media-{m}", {"m": F.when(F.coalesce(media, F.lit("")) == "", "unsorted").otherwise(media)})
    assert [r[0] for r in df.select(target).collect()] == ["media-music", "media-unsorted", "media-unsorted"]
    assert [r[0] for r in df.select(R.routing_rejects("media/{media_type}")).collect()] == [None, "empty_target",
                                                                                         "missing_field"]


def test_last_of_repeated_keys_counts(spark):
    df = spark.createDataFrame([('{"a": 1, "b": {"c": 1, "c": 2}, "a": 2}',)], "body string").withColumn("v", J.parse("body"))
    row = df.select(J.kind("v"), J.as_string(J.get("v", "a")), J.as_string(J.get("v", "b", "c")),
                    O.split_mapped_keys(F.col("v"), ["a"])[0]).first()
    assert tuple(row) == ("object", "2", "2", ["a"])
