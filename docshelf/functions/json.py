"""JSON values held as VARIANT.

Raw JSON text is parsed once per row with ``try_parse_json``; fields are
then read with ``variant_get`` paths, which tell an absent field (SQL NULL)
from a JSON null (a variant null) and never descend into arrays when a step
names an object key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def generated_id(*parts: Column) -> Column:
    """A deterministic document id for rows that carry none.

    It is derived from the row's own key, so a task that is retried after an
    executor loss produces the same id.
    """
    key = F.concat_ws("\u0001", *[p.cast("string") for p in parts])
    return F.concat(F.lit("auto-"), F.substring(F.sha2(key, 256), 1, 32))


#: A fraction whose digits after the point are all zero, with everything before it.  Strings are passed over whole.
_WHOLE_FRACTION = (r'\G((?:[^"0-9]++|"(?:[^"\\]++|\\.)*+"|[0-9]++(?!\.)|[0-9]++\.[0-9]++(?<!\.0{1,99})|[0-9]++\.0++(?=[eE]))*+'
                   r'[0-9]++\.0)0*+(?![0-9eE])')
#: A number, with everything since the one before.  Strings are passed over whole.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_END = "\u0001end"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def parse(text) -> Column:
    """VARIANT of a text that holds exactly one JSON value; null for any other text.

    The parser stops after the first complete value, so the text is read as the first item of a list whose last item
    must be a marker.  ``5.0`` stays a fraction: a decimal would lose its zeros and read as the integer 5.

    Of a key that an object repeats, the last value counts.  Spark takes that rule from the session, where it is set here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = _col(text)
    text = F.when(text.contains(".0"), F.regexp_replace(text, _WHOLE_FRACTION, "$1E0")).otherwise(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"\\u0001end"]')))

    def only_value(v: Column) -> Column:
        alone = (F.try_variant_get(v, "$[1]", "string") == _END) & F.variant_get(v, "$[2]", "variant").isNull()
        return F.when(alone, F.variant_get(v, "$[0]", "variant"))

    return once(listed, only_value)


def key_path(*keys: str) -> str:
    """A variant path that steps through object keys, whatever characters they hold."""
    return "$" + "".join("['" + k.replace("\\", "\\\\").replace("'", "\\'") + "']" for k in keys)


def get(v, *keys: str) -> Column:
    """The variant at an object path; SQL NULL when a key is missing or a step meets a non-object."""
    return F.variant_get(_col(v), key_path(*keys), "variant")


# JSON kind of each variant schema name (the part of schema_of_variant before "<" or "(").
KIND_OF_SCHEMA = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null",
                  "BIGINT": "number", "INT": "number", "SMALLINT": "number", "TINYINT": "number",
                  "DOUBLE": "number", "FLOAT": "number", "DECIMAL": "number"}


def kind(v, t: Column | None = None) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean, null; NULL when absent.

    ``t`` may pass an already computed ``schema_of_variant`` of the value.
    """
    t = F.schema_of_variant(_col(v)) if t is None else t
    lookup = F.create_map(*[F.lit(x) for kv in KIND_OF_SCHEMA.items() for x in kv])
    return F.when(t.isNotNull(), F.coalesce(lookup[F.regexp_extract(t, r"^[A-Z]+", 0)], F.lit("other")))


def is_integer(v, t: Column | None = None) -> Column:
    return (F.schema_of_variant(_col(v)) if t is None else t).rlike(INTEGER_TYPES)


class Value:
    """A JSON value with its schema (``t``), kind (``k``) and string form (``s``) as columns."""

    def __init__(self, x: Column, t: Column | None = None, k: Column | None = None, s: Column | None = None):
        self.x = x
        self.t = F.schema_of_variant(x) if t is None else t
        self.k = kind(x, self.t) if k is None else k
        self.s = F.try_variant_get(x, "$", "string") if s is None else s


def staged(df, fields: dict):
    """Decode JSON fields in separate projections; returns ``(df, {name: Value})``.

    ``fields`` maps a name to ``(variant column, key path)``.  Each step is
    its own projection, so every expression stays small enough for code
    generation and each decoded piece is computed once per row.
    """
    df = df.withColumns({f"_x_{n}": get(v, *path) for n, (v, path) in fields.items()})
    df = df.withColumns({**{f"_t_{n}": F.schema_of_variant(F.col(f"_x_{n}")) for n in fields},
                         **{f"_s_{n}": F.try_variant_get(F.col(f"_x_{n}"), "$", "string") for n in fields}})
    df = df.withColumns({f"_k_{n}": kind(F.col(f"_x_{n}"), F.col(f"_t_{n}")) for n in fields})
    vals = {n: Value(F.col(f"_x_{n}"), F.col(f"_t_{n}"), F.col(f"_k_{n}"), F.col(f"_s_{n}")) for n in fields}
    return df, vals


def drop_staged(df):
    return df.drop(*[c for c in df.columns if c[:3] in ("_x_", "_t_", "_s_", "_k_")])


def as_string(v) -> Column:
    """A JSON string unchanged; another scalar as its JSON text."""
    if isinstance(v, Value):
        return F.when(v.k == "string", v.s).otherwise(F.to_json(v.x))
    v = _col(v)
    return F.when(kind(v) == "string", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


def number_at(text, *keys: str) -> Column:
    """The number at an object path of a JSON text just as it is written there, so that ``1.50`` keeps its zero."""
    quoted = F.regexp_replace(_col(text), _NUMBER, '$1"$2"')
    return F.try_variant_get(F.try_parse_json(quoted), key_path(*keys), "string")


def as_array(v) -> Column:
    """Array of variants, or null when the value is not an array."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def as_object(v) -> Column:
    """Map of key to variant, or null when the value is not an object."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def wrap_array(v) -> Column:
    """An array stays; a single value becomes a one-element array; absent or null gives null."""
    v = _col(v)
    k = kind(v)
    return (F.when(k.isNull() | (k == "null"), F.lit(None).cast("array<variant>"))
            .when(k == "array", as_array(v))
            .otherwise(F.array(v)))


def to_json_keep_nulls(c: Column) -> Column:
    return F.to_json(c, {"ignoreNullFields": "false"})


def tuple_json(fields: list[str], named: bool = True) -> Column:
    """A tuple as JSON: a named object, or a positional array of its values (nulls kept)."""
    if named:
        return to_json_keep_nulls(F.struct(*fields))
    return F.to_json(F.array(*[F.col(c).cast("variant") for c in fields]))


def bag_json(bag, fields: list[str], named: bool = True) -> Column:
    """A bag (array of tuples) as a JSON array of tuples in either form."""
    bag = _col(bag)
    if named:
        return to_json_keep_nulls(F.transform(bag, lambda t: F.struct(*[t[c].alias(c) for c in fields])))
    return F.to_json(F.transform(bag, lambda t: F.array(*[t[c].cast("variant") for c in fields])))


def rows_to_json(cols: dict[str, Column], converters: dict | None = None, keep_nulls: bool = True) -> Column:
    """A document as JSON text; ``converters`` maps a field to user code applied to its value on the way out."""
    converters = converters or {}
    parts = [(converters[n](c) if n in converters else c).alias(n) for n, c in cols.items()]
    return to_json_keep_nulls(F.struct(*parts)) if keep_nulls else F.to_json(F.struct(*parts))
