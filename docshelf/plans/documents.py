"""Jobs over raw JSON lines and stored documents: typing, paths, dates and JSON output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions import dates as D
from docshelf.functions import json as J
from docshelf.operators import documents as O
from docshelf.session import new_folder
from docshelf.sources.collections import documents, read_collection
from docshelf.sources.tables import read_table

LINE_KEY = ["file_name", "line_no"]


def raw_objects(spark: SparkSession, tables: str, distinct: bool = False) -> DataFrame:
    """Raw lines whose body is a JSON object, with the parsed body in ``v``.

    Lines repeated with the same (file_name, line_no) are copies.  Most jobs
    drop copies on their small output; ``distinct`` drops them on the lines
    first, which keeps wide typing projections out of the aggregation.
    """
    raw = read_table(spark, tables, "raw_json_docs")
    if distinct:
        raw = raw.distinct()
    raw = raw.withColumn("v", J.parse("body"))
    return raw.where(J.kind("v") == "object")


def once_per_line(df: DataFrame) -> DataFrame:
    """Drop copies of a line from a job's output.

    Copies of a line are identical, so everything computed from them is
    identical too: a ``distinct`` over the output columns removes them with a
    hash aggregation (no sort, no per-key buffer) after the bodies have
    already been reduced to small typed values.
    """
    return df.distinct()


def declared_mapping(spark: SparkSession, tables: str, index: str, type_: str) -> list[tuple[str, str]]:
    """Declared ``(field_path, field_type)`` pairs of one collection, in path order (driver-side schema)."""
    rows = (read_table(spark, tables, "field_mappings")
            .where((F.col("index_name") == index) & (F.col("type_name") == type_))
            .select("field_path", "field_type").distinct().collect())
    return sorted((r[0], r[1]) for r in rows)


def fields_as_array(spark: SparkSession, tables: str) -> DataFrame:
    """tags and nested.bar read as arrays, single values wrapped."""
    docs = raw_objects(spark, tables)
    bar = O.struct_array(J.get("v", "nested", "bar"), {
        "date": lambda x: F.when(J.kind(x) == "null", None).otherwise(J.as_string(x)),
        "scores": O.long_array,
    })
    out = docs.select(*LINE_KEY, O.string_array(J.get("v", "tags")).alias("tags"), bar.alias("bar"))
    return once_per_line(out)


def drop_unmapped_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level keys kept and dropped against the ingest-* mapping."""
    mapped = [p for p, _ in declared_mapping(spark, tables, "ingest-*", "doc") if "." not in p]
    kept, dropped = O.split_mapped_keys(F.col("v"), mapped)
    out = raw_objects(spark, tables).select(*LINE_KEY, kept.alias("kept"), dropped.alias("dropped"))
    return once_per_line(out)


CONFORM_FIELDS = ["@id", "@timestamp", "media_type", "name", "number", "price", "available", "links"]


def conformed(spark: SparkSession, tables: str, converters: dict | None = None) -> DataFrame:
    mapping = declared_mapping(spark, tables, "ingest-*", "doc")
    wanted = [(p, t) for p, t in mapping if p.split(".")[0] in CONFORM_FIELDS]
    order = {f: i for i, f in enumerate(CONFORM_FIELDS)}
    wanted.sort(key=lambda pt: (order[pt[0].split(".")[0]], pt[0]))
    return O.conform(raw_objects(spark, tables, distinct=True), F.col("v"), wanted, converters)


def conform_raw_docs_to_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Raw documents typed by the ingest-* mapping; documents with a value that cannot take its type are rejected.

    The lines are typed once and written; the accepted documents and the
    rejects table (file_name, line_no, first failing field, its raw text)
    are both read from that output.
    """
    typed = conformed(spark, tables).select(
        *LINE_KEY, F.col("`@id`").alias("id"), F.col("`@timestamp`").alias("ts"), "media_type", "name", "number",
        "price", "available", F.when(F.col("links").isNotNull(), F.struct("links.url", "links.picture")).alias("links"),
        "_failed", "_failed_raw")
    folder = new_folder(spark, "conform_raw_docs_to_mapping")
    typed.write.parquet(f"{folder}/typed")
    written = spark.read.schema(typed.schema).parquet(f"{folder}/typed")
    written.where(F.col("_failed").isNotNull()).select(
        *LINE_KEY, F.col("_failed").alias("field"), F.col("_failed_raw").alias("raw")).write.parquet(f"{folder}/rejected")
    return written.where(F.col("_failed").isNull()).drop("_failed", "_failed_raw")


def infer_mapping_from_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each field path's type derived from all raw documents, with conflicts reported."""
    docs = raw_objects(spark, tables).select(*LINE_KEY, "received_at", "body").distinct().withColumn(
        "v", J.parse("body"))
    return O.infer_mapping(docs, F.col("v"), ["received_at", "file_name", "line_no"])


def coerce_values(spark: SparkSession, tables: str) -> DataFrame:
    """number, available and payload read from strings; the first bad field is named."""
    v = F.col("v")
    docs, x = J.staged(raw_objects(spark, tables, distinct=True),
                       {"n": (v, ("number",)), "a": (v, ("available",)), "p": (v, ("payload",))})
    n, n_bad = O.coerce_long(x["n"])
    a, a_bad = O.coerce_boolean(x["a"])
    p, p_bad = O.coerce_binary(x["p"])
    err = F.when(n_bad, "number").when(a_bad, "available").when(p_bad, "payload")
    return docs.select(*LINE_KEY, n.alias("number"), a.alias("available"), p.alias("payload"),
                       err.alias("error_field"))


def parse_dates(spark: SparkSession, tables: str) -> DataFrame:
    """@timestamp read as a timestamp from ISO 8601 or epoch milliseconds, beside its raw text."""
    docs, x = J.staged(raw_objects(spark, tables), {"ts": (F.col("v"), ("@timestamp",))})
    x = x["ts"]
    raw = F.when(x.x.isNull() | (x.k == "null"), None).otherwise(J.as_string(x))
    out = docs.select(*LINE_KEY, raw.alias("raw"), O.coerce_date(x)[0].alias("ts"))
    return once_per_line(out)


def json_paths(spark: SparkSession, tables: str,
               paths: tuple[str, ...] = ("@id", "links.url", "nested.what", "nested.bar.date")) -> DataFrame:
    """State (absent, null, value) and text of dotted paths, not descending into arrays."""
    docs, x = J.staged(raw_objects(spark, tables), {f"p{i}": (F.col("v"), tuple(p.split("."))) for i, p in enumerate(paths)})
    entries = []
    for i, p in enumerate(paths):
        state, value = O.path_state(x[f"p{i}"], J.number_at("body", *p.split(".")))
        entries.append(F.struct(F.lit(p).alias("path"), state.alias("state"), value.alias("value")))
    out = docs.select(*LINE_KEY, F.inline(F.array(*entries)))
    return out.distinct()


def empty_as_null(spark: SparkSession, tables: str) -> DataFrame:
    """Empty and blank strings of name, description, genre and url become null."""
    def blank_to_null(c):
        return F.when(F.col(c).rlike(r"[^\p{IsWhite_Space}]"), F.col(c)).alias(c)

    return documents(spark, tables).select("_index", "_type", "_id",
                                           *[blank_to_null(c) for c in ["name", "description", "genre", "url"]])


def format_dates(spark: SparkSession, tables: str) -> DataFrame:
    """released written as epoch milliseconds and as ISO 8601 text."""
    return documents(spark, tables).select("_index", "_type", "_id", D.epoch_millis("released").alias("released_ms"),
                                           D.iso_millis("released").alias("released_iso"))


ALBUM_BODY = ["name", "description", "url", "pictures", "genre", "tags", "plays", "rating", "released", "links",
              "tracks"]


def _album_body_epoch(df: DataFrame) -> list:
    cols = []
    for c in ALBUM_BODY:
        if c == "released":
            cols.append(D.epoch_millis(c).alias(c))
        elif c == "tracks":
            cols.append(F.transform(c, lambda t: F.struct(t["title"].alias("title"),
                                                          D.epoch_millis(t["released"]).alias("released"),
                                                          t["scores"].alias("scores"))).alias(c))
        else:
            cols.append(F.col(c))
    return cols


def rows_to_json(spark: SparkSession, tables: str) -> DataFrame:
    """music_2024/albums serialized as JSON that keeps nulls; timestamps as epoch milliseconds."""
    albums = read_collection(spark, tables, "music_2024", "albums")
    return albums.select("_id", J.to_json_keep_nulls(F.struct(*_album_body_epoch(albums))).alias("json"))


def scan_as_json_text(spark: SparkSession, tables: str) -> DataFrame:
    """music_2024/albums as (id, JSON source); null fields are absent, as in the stored source."""
    albums = read_collection(spark, tables, "music_2024", "albums")
    return albums.select("_id", F.to_json(F.struct(*_album_body_epoch(albums))).alias("json"))


def nested_docs_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """One row per nested track of music_2024/albums; albums without tracks keep one row."""
    albums = read_collection(spark, tables, "music_2024", "albums")
    exploded = albums.select(F.col("_id").alias("album_id"), F.posexplode_outer("tracks").alias("p", "t"))
    return exploded.select("album_id", (F.col("p") + 1).cast("int").alias("pos"), F.col("t.title").alias("title"),
                           F.col("t.released").alias("released"), F.size("t.scores").cast("int").alias("scores_count"))


TUPLE_FIELDS = ["title", "author", "lang", "body", "source", "number"]


def tuples_and_bags(spark: SparkSession, tables: str) -> DataFrame:
    """Stream tuples as JSON in both forms: a named object and a positional array."""
    t = read_table(spark, tables, "tuple_log").dropDuplicates(["msg_id", "attempt"])
    named = J.tuple_json(TUPLE_FIELDS, named=True)
    positional = J.tuple_json(TUPLE_FIELDS, named=False)
    return t.select("msg_id", "attempt", named.alias("named"), positional.alias("positional"))


def custom_converter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw documents typed with user conversions per field in place of the built-in ones.

    The converters below are the user's code: ``price`` given as text with a
    currency sign or comma is read as a number, ``available`` also accepts
    yes/no/1/0, and ``name`` is read trimmed and upper-cased.  Other fields keep
    the mapping's conversions.
    """
    def price(x):
        s = F.regexp_replace(J.as_string(x), r"[^0-9.\-]", "")
        value = F.when(x.k.isin("number", "string"), F.round(s.try_cast("double"), 2))
        return value, x.x.isNotNull() & (x.k != "null") & value.isNull()

    def available(x):
        s = F.lower(F.trim(J.as_string(x)))
        value = F.when(s.isin("true", "yes", "1"), True).when(s.isin("false", "no", "0"), False)
        return value, F.lit(False)

    def name(x):
        return F.upper(F.trim(J.as_string(x))), F.lit(False)

    typed = conformed(spark, tables, {"price": price, "available": available, "name": name})
    return typed.select(*LINE_KEY, F.col("`@id`").alias("id"), "name", "price", "available", "number",
                        F.col("_failed").alias("failed_field"))


# --- reference SQL ------------------------------------------------------------

_BLANK = r"'^[\s\x{0B}\x{85}\p{Z}]*$'"
EMPTY_AS_NULL_SQL = "SELECT _index, _type, _id, " + ", ".join(
    f"CASE WHEN regexp_matches({c}, {_BLANK}) THEN NULL ELSE {c} END AS {c}"
    for c in ["name", "description", "genre", "url"]) + " FROM collection_docs"

NESTED_DOCS_FLATTEN_SQL = """
SELECT _id AS album_id, NULL::INTEGER AS pos, NULL AS title, NULL::TIMESTAMPTZ AS released, NULL::INTEGER AS scores_count
FROM collection_docs WHERE _index = 'music_2024' AND _type = 'albums' AND (tracks IS NULL OR len(tracks) = 0)
UNION ALL
SELECT _id, CAST(i AS INTEGER), tracks[i].title, tracks[i].released, CAST(len(tracks[i].scores) AS INTEGER)
FROM (SELECT _id, tracks, generate_subscripts(tracks, 1) AS i FROM collection_docs
      WHERE _index = 'music_2024' AND _type = 'albums' AND len(tracks) > 0)
"""

# Raw lines once each, keeping those whose body is a JSON object.
OBJECT_LINES_SQL = """(SELECT DISTINCT file_name, line_no, body, received_at FROM raw_json_docs
                      WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT')"""
JSON_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"
_ISO_DT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)"


def json_date_sql(t: str, s: str) -> str:
    """SQL timestamp of a JSON value given its json_type ``t`` and text ``s``."""
    return (f"CASE WHEN {t} IN {JSON_NUMBER_TYPES} THEN epoch_ms(CAST(floor(CAST({s} AS DOUBLE)) AS BIGINT))::TIMESTAMPTZ "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({s} || 'T00:00:00Z' AS TIMESTAMPTZ) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_ISO_DT}') THEN TRY_CAST({s} AS TIMESTAMPTZ) END")


PARSE_DATES_SQL = f"""
WITH x AS (SELECT file_name, line_no, json_type(body, '$."@timestamp"') AS t, json_extract_string(body, '$."@timestamp"') AS s,
                  CAST(json_extract(body, '$."@timestamp"') AS VARCHAR) AS j FROM {OBJECT_LINES_SQL})
SELECT file_name, line_no, CASE WHEN t IS NULL OR t = 'NULL' THEN NULL WHEN t = 'VARCHAR' THEN s ELSE j END AS raw,
       {json_date_sql('t', 's')} AS ts
FROM x
"""

JSON_PATHS_SQL = " UNION ALL ".join(
    f"""SELECT file_name, line_no, '{p}' AS path,
       CASE WHEN json_type(body, '{jp}') IS NULL THEN 'absent' WHEN json_type(body, '{jp}') = 'NULL' THEN 'null' ELSE 'value' END AS state,
       CASE WHEN json_type(body, '{jp}') = 'VARCHAR' THEN json_extract_string(body, '{jp}')
            WHEN json_type(body, '{jp}') <> 'NULL' THEN CAST(json_extract(body, '{jp}') AS VARCHAR) END AS value
FROM {OBJECT_LINES_SQL}"""
    for p, jp in [("@id", '$."@id"'), ("links.url", "$.links.url"), ("nested.what", "$.nested.what"),
                  ("nested.bar.date", "$.nested.bar.date")])

_B64 = "(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
COERCE_VALUES_SQL = f"""
WITH x AS (SELECT file_name, line_no,
             json_type(body, '$.number') AS nt, json_extract_string(body, '$.number') AS ns,
             json_type(body, '$.available') AS avt, json_extract_string(body, '$.available') AS avs,
             json_type(body, '$.payload') AS pt, json_extract_string(body, '$.payload') AS ps FROM {OBJECT_LINES_SQL}),
v AS (SELECT *,
        (nt IS NULL OR nt = 'NULL' OR (nt = 'VARCHAR' AND ns = '')) AS nb,
        (avt IS NULL OR avt = 'NULL' OR (avt = 'VARCHAR' AND avs = '')) AS ab,
        (pt IS NULL OR pt = 'NULL' OR (pt = 'VARCHAR' AND ps = '')) AS pb,
        CASE WHEN nt IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT') THEN TRY_CAST(ns AS BIGINT)
             WHEN nt = 'VARCHAR' AND regexp_full_match(ns, '[+-]?\\d+') THEN TRY_CAST(ns AS BIGINT) END AS n,
        CASE WHEN avt = 'BOOLEAN' THEN avs = 'true' WHEN avt = 'VARCHAR' THEN lower(avs) = 'true' END AS a,
        CASE WHEN pt = 'VARCHAR' AND regexp_full_match(ps, '{_B64}') THEN from_base64(ps) END AS p
      FROM x)
SELECT file_name, line_no, CASE WHEN nb THEN NULL ELSE n END AS number, CASE WHEN ab THEN NULL ELSE a END AS available,
       CASE WHEN pb THEN NULL ELSE p END AS payload,
       CASE WHEN NOT nb AND n IS NULL THEN 'number' WHEN NOT ab AND a IS NULL THEN 'available'
            WHEN NOT pb AND p IS NULL THEN 'payload' END AS error_field
FROM v
"""

DROP_UNMAPPED_FIELDS_SQL = f"""
WITH m AS (SELECT list(field_path) AS mapped FROM field_mappings
           WHERE index_name = 'ingest-*' AND type_name = 'doc' AND NOT contains(field_path, '.'))
SELECT file_name, line_no,
       list_sort(list_distinct(list_filter(json_keys(body), lambda k: list_contains(m.mapped, k)))) AS kept,
       list_sort(list_distinct(list_filter(json_keys(body), lambda k: NOT list_contains(m.mapped, k)))) AS dropped
FROM {OBJECT_LINES_SQL}, m
"""


def _blank_sql(t: str, s: str) -> str:
    return f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'VARCHAR' AND {s} = ''))"


def _typed_sql(kind: str, path: str) -> str:
    """SQL value of one mapped scalar at a JSON path of ``bj`` (NULL when absent, blank or not convertible)."""
    t, s, j = f"json_type(bj, '{path}')", f"json_extract_string(bj, '{path}')", f"CAST(json_extract(bj, '{path}') AS VARCHAR)"
    ints = "('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')"
    if kind == "string":
        v = f"CASE WHEN {t} = 'VARCHAR' THEN {s} WHEN {t} IN {JSON_NUMBER_TYPES} OR {t} = 'BOOLEAN' THEN {j} END"
    elif kind == "long":
        v = (f"CASE WHEN {t} IN {ints} THEN TRY_CAST({s} AS BIGINT) WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({s} AS DECIMAL(38,6))) AS BIGINT) "
             f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?\\d+') THEN TRY_CAST({s} AS BIGINT) END")
    elif kind == "double":
        v = (f"CASE WHEN {t} IN {JSON_NUMBER_TYPES} THEN TRY_CAST({s} AS DOUBLE) "
             f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({s} AS DOUBLE) END")
    elif kind == "boolean":
        v = f"CASE WHEN {t} = 'BOOLEAN' THEN {s} = 'true' WHEN {t} = 'VARCHAR' THEN lower({s}) = 'true' END"
    elif kind == "date":
        v = json_date_sql(t, s)
    else:
        raise ValueError(kind)
    return f"CASE WHEN {_blank_sql(t, s)} THEN NULL ELSE {v} END", f"(NOT {_blank_sql(t, s)} AND ({v}) IS NULL)"


_CONFORM_SCALARS = [("id", "string", '$."@id"'), ("ts", "date", '$."@timestamp"'), ("media_type", "string", "$.media_type"),
                    ("name", "string", "$.name"), ("number", "long", "$.number"), ("price", "double", "$.price"),
                    ("available", "boolean", "$.available")]


def _conform_sql() -> str:
    cols, bads = [], []
    for name, kind, path in _CONFORM_SCALARS:
        v, b = _typed_sql(kind, path)
        cols.append(f"{v} AS {name}")
        bads.append(b)
    uv, ub = _typed_sql("string", "$.links.url")
    pv, pb = _typed_sql("string", "$.links.picture")
    lt, ls = "json_type(bj, '$.links')", "json_extract_string(bj, '$.links')"
    cols.append(f"CASE WHEN {lt} = 'OBJECT' THEN struct_pack(url := {uv}, picture := {pv}) END AS links")
    bads.append(f"(NOT {_blank_sql(lt, ls)} AND ({lt} <> 'OBJECT' OR {ub} OR {pb}))")
    return (f"SELECT file_name, line_no, {', '.join(c for c in cols)} FROM "
            f"(SELECT *, body AS bj FROM {OBJECT_LINES_SQL}) WHERE NOT ({' OR '.join(bads)})")


CONFORM_RAW_DOCS_TO_MAPPING_SQL = _conform_sql()


def _text_or_null_sql(x: str) -> str:
    return (f"CASE WHEN json_type({x}) = 'VARCHAR' THEN json_extract_string({x}, '$') "
            f"WHEN json_type({x}) = 'NULL' THEN NULL ELSE CAST({x} AS VARCHAR) END")


def _wrap_sql(x: str, elem) -> str:
    return (f"CASE WHEN json_type({x}) IS NULL OR json_type({x}) = 'NULL' THEN NULL "
            f"WHEN json_type({x}) = 'ARRAY' THEN list_transform(CAST(json_extract({x}, '$[*]') AS JSON[]), lambda e: {elem('e')}) "
            f"ELSE [{elem(x)}] END")


FIELDS_AS_ARRAY_SQL = f"""
SELECT file_name, line_no, {_wrap_sql("json_extract(body, '$.tags')", _text_or_null_sql)} AS tags,
       {_wrap_sql("json_extract(body, '$.nested.bar')", lambda e: (
           f"struct_pack(date := {_text_or_null_sql(f'json_extract({e}, ' + chr(39) + '$.date' + chr(39) + ')')}, "
           f"scores := {_wrap_sql(f'json_extract({e}, ' + chr(39) + '$.scores' + chr(39) + ')', lambda s: f'TRY_CAST(json_extract_string({s}, ' + chr(39) + '$' + chr(39) + ') AS BIGINT)')})"))} AS bar
FROM {OBJECT_LINES_SQL}
"""

INFER_MAPPING_FROM_JSON_SQL = f"""
WITH l AS {OBJECT_LINES_SQL},
n AS (SELECT l.received_at, l.file_name, l.line_no, t.id, t.type,
             replace(regexp_replace(regexp_replace(t.fullkey, '\\[\\d+\\]', '', 'g'), '^\\$\\.?', ''), '"', '') AS path,
             CASE WHEN t.type = 'VARCHAR' THEN t.value ->> '$' END AS s
      FROM l, json_tree(l.body) AS t),
v AS (SELECT *, CASE WHEN type = 'OBJECT' THEN 'object'
                     WHEN type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT') THEN 'long'
                     WHEN type = 'DOUBLE' THEN 'double'
                     WHEN type = 'BOOLEAN' THEN 'boolean'
                     WHEN type = 'VARCHAR' THEN CASE WHEN {json_date_sql("'VARCHAR'", 's')} IS NOT NULL THEN 'date' ELSE 'string' END
                END AS vt
      FROM n WHERE path <> ''),
p AS (SELECT path, list_distinct(list(vt)) AS types,
             arg_min(vt, struct_pack(r := received_at, f := file_name, n := line_no, i := id)) AS first
      FROM v WHERE vt IS NOT NULL GROUP BY path)
SELECT path,
       CASE WHEN len(types) = 1 THEN types[1]
            WHEN list_bool_and(list_transform(types, lambda t: t IN ('long', 'double'))) THEN 'double'
            WHEN list_bool_and(list_transform(types, lambda t: t IN ('date', 'string'))) THEN 'string'
            ELSE first END AS field_type,
       len(types) > 1 AND NOT list_bool_and(list_transform(types, lambda t: t IN ('long', 'double')))
                      AND NOT list_bool_and(list_transform(types, lambda t: t IN ('date', 'string'))) AS conflict
FROM p
"""

TUPLES_AND_BAGS_SQL = """
SELECT DISTINCT msg_id, attempt,
       to_json(struct_pack(title := title, author := author, lang := lang, body := body, source := source, number := number)) AS named,
       '[' || concat_ws(',', coalesce(to_json(title), 'null'), coalesce(to_json(author), 'null'), coalesce(to_json(lang), 'null'),
                       coalesce(to_json(body), 'null'), coalesce(to_json(source), 'null'), coalesce(to_json(number), 'null')) || ']' AS positional
FROM tuple_log
"""

# Epoch milliseconds rounded down (before 1970 too), as the jobs write them.
_MS = "CAST(floor(epoch_us({}) / 1000) AS BIGINT)"
_TRACKS_SQL = f"list_transform(tracks, lambda t: struct_pack(title := t.title, released := {_MS.format('t.released')}, scores := t.scores))"
ROWS_TO_JSON_SQL = f"""
SELECT _id, to_json(struct_pack(name := name, description := description, url := url, pictures := pictures, genre := genre,
                                tags := tags, plays := plays, rating := rating, released := {_MS.format('released')}, links := links,
                                tracks := {_TRACKS_SQL})) AS json
FROM collection_docs WHERE _index = 'music_2024' AND _type = 'albums'
"""

FORMAT_DATES_SQL = """
WITH d AS (SELECT _index, _type, _id, CAST(floor(epoch_us(released) / 1000) AS BIGINT) AS ms FROM collection_docs)
SELECT _index, _type, _id, ms AS released_ms,
       strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN ((ms % 1000) + 1000) % 1000 <> 0 THEN '.' || lpad(CAST(((ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0') ELSE '' END
         || 'Z' AS released_iso
FROM d
"""

# Compared as parsed JSON after dropping null members: the stored source has no value for them.
SCAN_AS_JSON_TEXT_JSON_SQL = ROWS_TO_JSON_SQL
