"""Typing and reshaping raw JSON documents.

Bodies are parsed once into VARIANT; every operator here is a set of
Column expressions over that variant, so a document is decoded by the
JVM in the scan's stage and never leaves it.  Mappings (a few declared
field types) are read on the driver; rows never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.functions import dates as D
from docshelf.functions import json as J

BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
DECIMAL_INTEGER = r"^[+-]?\d+$"
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _text_or_null(x: Column) -> Column:
    """Element as text; a JSON null stays null."""
    return F.when(J.kind(x) == "null", None).otherwise(J.as_string(x))


def string_array(v: Column) -> Column:
    """A field read as ``array<string>``: single values are wrapped, numbers keep their JSON text."""
    return F.transform(J.wrap_array(v), _text_or_null)


def long_array(v: Column) -> Column:
    return F.transform(J.wrap_array(v), lambda x: F.try_variant_get(x, "$", "bigint"))


def struct_array(v: Column, fields: dict) -> Column:
    """A field read as an array of structs; ``fields`` maps a child name to a function of its variant."""
    return F.transform(J.wrap_array(v), lambda e: F.struct(*[fn(J.get(e, k)).alias(k) for k, fn in fields.items()]))


def path_state(x, number: Column | None = None) -> tuple[Column, Column]:
    """``(state, value)`` of a value found at a path: absent, null or value; value as text.

    ``number`` may give the text of a number as it was written, which the parsed value no longer tells.
    """
    x = x if isinstance(x, J.Value) else J.Value(x)
    state = F.when(x.x.isNull(), "absent").when(x.k == "null", "null").otherwise("value")
    text = J.as_string(x) if number is None else F.when(x.k == "number", number).otherwise(J.as_string(x))
    return state, F.when(state == "value", text)


# --- coercion of single values --------------------------------------------
# Each coercion takes a ``J.Value`` (or a variant column) and returns
# ``(value, bad)``: absent, JSON null and the empty string give a null value
# that is not bad.

def _value(x) -> J.Value:
    return x if isinstance(x, J.Value) else J.Value(x)


def _blank(x: J.Value) -> Column:
    return x.x.isNull() | (x.k == "null") | ((x.k == "string") & (x.s == ""))


def coerce_long(x, fractions: bool = False) -> tuple[Column, Column]:
    """A long: a JSON integer or a decimal integer string.

    With ``fractions`` a JSON fraction is cut toward zero instead of being bad.
    """
    x = _value(x)
    if fractions:
        from_num = F.try_variant_get(x.x, "$", "decimal(38,18)").try_cast("bigint")
    else:
        from_num = F.when(J.is_integer(x.x, x.t), F.try_variant_get(x.x, "$", "bigint"))
    value = (F.when(_blank(x), None)
             .when(x.k == "number", from_num)
             .when((x.k == "string") & x.s.rlike(DECIMAL_INTEGER), x.s.try_cast("bigint")))
    return value, ~_blank(x) & value.isNull()


def coerce_double(x) -> tuple[Column, Column]:
    x = _value(x)
    value = (F.when(_blank(x), None)
             .when(x.k == "number", F.try_variant_get(x.x, "$", "double"))
             .when((x.k == "string") & x.s.rlike(DECIMAL_NUMBER), x.s.try_cast("double")))
    return value, ~_blank(x) & value.isNull()


def coerce_boolean(x) -> tuple[Column, Column]:
    """JSON true/false as is; a string is true exactly when it equals 'true' in any case."""
    x = _value(x)
    value = (F.when(_blank(x), None)
             .when(x.k == "boolean", F.try_variant_get(x.x, "$", "boolean"))
             .when(x.k == "string", F.lower(x.s) == "true"))
    return value, ~_blank(x) & value.isNull()


def coerce_binary(x) -> tuple[Column, Column]:
    """Bytes of standard (padded) base64 text."""
    x = _value(x)
    value = F.when(_blank(x), None).when((x.k == "string") & x.s.rlike(BASE64), F.unbase64(x.s))
    return value, ~_blank(x) & value.isNull()


def coerce_string(x) -> tuple[Column, Column]:
    """Strings as is, numbers and booleans as their JSON text; objects and arrays are bad."""
    x = _value(x)
    value = (F.when(_blank(x), None)
             .when(x.k == "string", x.s)
             .when(x.k.isin("number", "boolean"), F.to_json(x.x)))
    return value, ~_blank(x) & value.isNull()


def coerce_date(x) -> tuple[Column, Column]:
    """Epoch milliseconds as a number, or ISO 8601 text with a zone, in UTC."""
    x = _value(x)
    millis = F.try_variant_get(x.x, "$", "decimal(38,6)")
    parsed = (F.when(x.k == "number", F.timestamp_millis(F.floor(millis).try_cast("bigint")))
              .when(x.k == "string", D.parse_iso(x.s)))
    value = F.when(_blank(x), None).otherwise(parsed)
    return value, ~_blank(x) & value.isNull()


SCALAR_COERCIONS = {
    "string": coerce_string, "multi_field": coerce_string, "ip": coerce_string,
    "long": lambda x: coerce_long(x, fractions=True), "integer": lambda x: coerce_long(x, fractions=True),
    "short": lambda x: coerce_long(x, fractions=True), "byte": lambda x: coerce_long(x, fractions=True),
    "token_count": lambda x: coerce_long(x, fractions=True),
    "double": coerce_double, "float": coerce_double,
    "boolean": coerce_boolean, "date": coerce_date, "binary": coerce_binary,
}


def conform_field(x, field_type: str, children: dict[str, str] | None = None) -> tuple[Column, Column]:
    """``(typed value, bad)`` of one value under a mapped type; objects recurse into ``children``."""
    x = _value(x)
    if field_type == "object":
        parts = {name: conform_field(J.get(x.x, name), t) for name, t in (children or {}).items()}
        is_obj = x.k == "object"
        value = F.when(is_obj, F.struct(*[p[0].alias(n) for n, p in parts.items()]))
        bad_kid = F.lit(False)
        for _, (_, b) in parts.items():
            bad_kid = bad_kid | b
        return value, ~_blank(x) & (~is_obj | bad_kid)
    return SCALAR_COERCIONS.get(field_type, coerce_string)(x)


def conform(df: DataFrame, v: Column, mapping: list[tuple[str, str]], converters: dict | None = None) -> DataFrame:
    """Type top-level fields by a mapping ``[(path, type)]``; dotted paths give object children.

    Adds one column per top-level field, ``_failed`` (the first field in
    mapping order whose value cannot take its type) and ``_failed_raw`` (its
    raw text).  ``converters`` maps a field to ``fn(J.Value) -> (value, bad)``
    and replaces the built-in conversion of that field.

    Every path, children of objects included, is decoded once in its own
    projection step, and a value is bad exactly when it is present but
    converts to null, so the generated code stays small per field.
    """
    converters = converters or {}
    top: dict[str, str] = {}
    kids: dict[str, dict[str, str]] = {}
    for path, ftype in mapping:
        head, _, rest = path.partition(".")
        if rest:
            kids.setdefault(head, {})[rest] = ftype
        else:
            top[head] = ftype
    specs, scalars, objects = {}, {}, {}
    for i, name in enumerate(top):
        a = f"f{i}"
        specs[a] = (v, (name,))
        if top[name] == "object" and name not in converters:
            objects[a] = (name, {})
            for j, (child, ctype) in enumerate(kids.get(name, {}).items()):
                specs[f"{a}c{j}"] = (v, (name, child))
                scalars[f"{a}c{j}"] = (child, ctype)
                objects[a][1][child] = f"{a}c{j}"
        else:
            scalars[a] = (name, top[name])
    df, vals = J.staged(df, specs)
    values, bads = {}, {}
    for a, (name, ftype) in scalars.items():
        if name in converters and a in [f"f{i}" for i in range(len(top))]:
            values[a], bads[a] = converters[name](vals[a])
        else:
            values[a] = SCALAR_COERCIONS.get(ftype, coerce_string)(vals[a])[0]
    df = df.withColumns({f"_v_{a}": c for a, c in values.items()})
    df = df.withColumns({f"_b_{a}": bads.get(a, ~_blank(vals[a]) & F.col(f"_v_{a}").isNull()) for a in values})
    obj_values, obj_bads = {}, {}
    for a, (name, children) in objects.items():
        x = vals[a]
        is_obj = x.k == "object"
        obj_values[a] = F.when(is_obj, F.struct(*[F.col(f"_v_{c}").alias(n) for n, c in children.items()]))
        bad_kid = F.lit(False)
        for c in children.values():
            bad_kid = bad_kid | F.col(f"_b_{c}")
        obj_bads[a] = ~_blank(x) & (~is_obj | bad_kid)
    df = df.withColumns({**{f"_v_{a}": c for a, c in obj_values.items()},
                         **{f"_b_{a}": c for a, c in obj_bads.items()}})
    failed, raw = F.lit(None).cast("string"), F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(top))):
        a = f"f{i}"
        failed = F.when(F.col(f"_b_{a}"), F.lit(name)).otherwise(failed)
        raw = F.when(F.col(f"_b_{a}"), J.as_string(vals[a])).otherwise(raw)
    df = df.withColumns({**{name: F.col(f"_v_f{i}") for i, name in enumerate(top)},
                         "_failed": failed, "_failed_raw": raw})
    return J.drop_staged(df).drop(*[c for c in df.columns if c[:3] in ("_v_", "_b_")])


def object_keys(v: Column) -> Column:
    """Top-level keys of a JSON object (null when the value is not an object)."""
    return F.map_keys(J.as_object(v))


def split_mapped_keys(v: Column, mapped: list[str]) -> tuple[Column, Column]:
    """``(kept, dropped)``: sorted distinct top-level keys that the mapping declares, and the others."""
    names = F.array(*[F.lit(m) for m in sorted(set(mapped))]) if mapped else F.array().cast("array<string>")
    keys = F.array_distinct(object_keys(v))
    kept = F.array_sort(F.filter(keys, lambda k: F.array_contains(names, k)))
    dropped = F.array_sort(F.filter(keys, lambda k: ~F.array_contains(names, k)))
    return kept, dropped


# --- dynamic mapping ---------------------------------------------------------

def value_type(x) -> Column:
    """Dynamic-mapping type of one JSON value; null for JSON null and arrays."""
    x = _value(x)
    k, s = x.k, x.s
    return (F.when(k == "object", "object")
            .when(k == "number", F.when(J.is_integer(x.x, x.t), "long").otherwise("double"))
            .when(k == "boolean", "boolean")
            .when(k == "string", F.when(D.is_iso(s), "date").otherwise("string")))


def json_nodes(df: DataFrame, v: Column, keep: list[str]) -> DataFrame:
    """Every value inside each JSON document, one row per value: ``keep`` columns, ``path``, ``pos``, ``x``.

    Object members extend the dotted path; array elements keep their array's
    path.  ``pos`` is the list of member/element positions from the root, for
    document order.  The walk is one recursive query over ``variant_explode``,
    so Spark expands all levels itself; it fails beyond the session's
    ``spark.sql.cteRecursionLevelLimit`` and never cuts a document.
    """
    import uuid

    view = f"docshelf_nodes_{uuid.uuid4().hex}"
    df.select(*[F.col(c) for c in keep], v.alias("_v")).createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in keep)
    n_cols = ", ".join(f"n.`{c}`" for c in keep)
    spark = df.sparkSession
    nodes = spark.sql(f"""
        WITH RECURSIVE nodes({cols}, path, pos, x) AS (
          SELECT {cols}, CAST('' AS STRING), CAST(array() AS ARRAY<INT>), _v FROM {view}
          UNION ALL
          SELECT {n_cols},
                 CASE WHEN e.key IS NULL THEN n.path WHEN n.path = '' THEN e.key ELSE n.path || '.' || e.key END,
                 array_append(n.pos, e.pos), e.value
          FROM nodes n, LATERAL variant_explode(n.x) AS e)
        SELECT {cols}, path, pos, x FROM nodes WHERE path <> '' LIMIT ALL""")
    spark.catalog.dropTempView(view)
    return nodes


def infer_mapping(df: DataFrame, v: Column, order: list[str]) -> DataFrame:
    """Each path's type over all documents, widening long+double and date+string; other mixes conflict.

    Values are those of :func:`json_nodes` (objects described and descended,
    array elements counted under the array's path, nulls and empty arrays
    counting nothing).  A conflicting path takes the type of its first value
    in ``order`` (then document order).
    """
    nodes = json_nodes(df, v, order)
    values = nodes.withColumn("type", value_type(F.col("x"))).where(F.col("type").isNotNull())
    first_key = F.struct(*[F.col(c) for c in order], F.col("pos"))
    per_path = values.groupBy("path").agg(F.collect_set("type").alias("types"),
                                          F.min_by("type", first_key).alias("first"))
    types = F.col("types")

    def only(allowed):
        return F.forall(types, lambda t: t.isin(*allowed))

    field_type = (F.when(F.size(types) == 1, types[0])
                  .when(only(["long", "double"]), "double")
                  .when(only(["date", "string"]), "string")
                  .otherwise(F.col("first")))
    conflict = (F.size(types) > 1) & ~only(["long", "double"]) & ~only(["date", "string"])
    return per_path.select("path", field_type.alias("field_type"), conflict.alias("conflict"))
