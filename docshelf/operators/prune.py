"""Fields dropped from JSON documents by path globs, at any level and without a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.functions import json as J
from docshelf.functions.globs import glob_regex
from docshelf.functions.json import once


def max_depth(docs: DataFrame, text: str) -> int:
    """How deep objects and arrays are nested in a column of JSON texts, at most (0: scalars only)."""
    brackets = F.regexp_replace(F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', ""), r"[^\[\]{}]", "")
    steps = F.transform(F.split(brackets, ""), lambda c: F.when(c.isin("[", "{"), 1).when(c.isin("]", "}"), -1).otherwise(0))
    deepest = F.aggregate(steps, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), lambda a, s: F.struct(
        (a["now"] + s).alias("now"), F.greatest(a["most"], a["now"] + s).alias("most")))["most"]
    return docs.agg(F.max(deepest)).first()[0] or 0


def pruned_json(v: Column, excludes: list[str], depth: int) -> Column:
    """JSON text of a document without the fields whose path fits one of ``excludes``.

    A path is the keys on the way joined by dots; list elements have their list's path.  A dropped key takes its value
    with it; an object left without keys stays.  Other values stay as they are.  ``depth`` is the depth of the documents.
    """
    dropped = "|".join(f"(?:{glob_regex(e)})" for e in excludes) or r"\A(?!)"

    def text(x: Column, path: Column, left: int) -> Column:
        if not left:
            return F.to_json(x)

        def member(e: Column) -> Column:
            return F.concat(F.coalesce(F.concat(F.to_json(e["key"].cast("variant")), F.lit(":")), F.lit("")),
                            text(e["x"], e["path"], left - 1))

        def container(kind: Column) -> Column:
            is_object = kind == "object"
            below = F.transform(F.map_entries(J.as_object(x)), lambda e: F.struct(
                e["key"].alias("key"), e["value"].alias("x"),
                F.concat(path, F.when(path == "", "").otherwise("."), e["key"]).alias("path")))
            items = F.transform(J.as_array(x), lambda e: F.struct(
                F.lit(None).cast("string").alias("key"), e.alias("x"), path.alias("path")))
            kept = F.when(is_object, F.filter(below, lambda e: ~e["path"].rlike(dropped))).otherwise(items)
            inside = F.array_join(F.transform(kept, member), ",")
            return (F.when(is_object, F.concat(F.lit("{"), inside, F.lit("}")))
                    .when(kind == "array", F.concat(F.lit("["), inside, F.lit("]"))).otherwise(F.to_json(x)))

        return once(J.kind(x), container)

    return text(v, F.lit(""), depth)
