"""Scripted updates and their parameters.

A script computes the new document from the stored one; the batch row only
supplies the id and parameters.  The common scripts are folds that Spark
can pre-aggregate map-side, so they are offered as such: adding a counter
(``sum``), adding to a set (distinct ``(id, value)`` pairs) and assigning a
value (``max_by``).
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.operators.writes import _rejects, distinct_rows

_CONST = re.compile(r"^<(.*)>$", re.S)


def _constant(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def param_columns(spec: str) -> dict[str, Column]:
    """Parameter columns from a setting such as ``"delta:plays, tag:media_type, boost:<-2>"``.

    ``name:field`` binds a (dotted) field; ``name:<value>`` a typed constant,
    sign kept.
    """
    out: dict[str, Column] = {}
    for item in [s.strip() for s in spec.split(",") if s.strip()]:
        name, _, source = item.partition(":")
        name, source = name.strip(), source.strip()
        m = _CONST.match(source)
        out[name] = F.lit(_constant(m.group(1))) if m else F.col(source)
    return out


def bind_params(spec: str | dict[str, Column], fixed_json: str | dict | None = None) -> Column:
    """Script parameters as a JSON object; a fixed JSON object, when set, replaces them all."""
    if fixed_json is not None:
        obj = json.loads(fixed_json) if isinstance(fixed_json, str) else fixed_json
        return F.lit(json.dumps(obj, ensure_ascii=False))
    cols = param_columns(spec) if isinstance(spec, str) else spec
    return F.to_json(F.struct(*[c.alias(n) for n, c in cols.items()]), {"ignoreNullFields": "false"})


def counter_upsert(target: DataFrame, batch: DataFrame, field: str, delta: Column, id_col: str = "doc_id",
                   order: str = "seq", insert_fields: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Scripted upsert ``doc[field] += delta``.

    A stored document gets every row's delta (a stored null counts as 0) and
    one version per row.  An absent id is inserted from its first row without
    running the script (so its ``field`` is that row's delta), and each later
    row adds its delta and a version.  Rows without an id (``no_id``) or
    without the parameter (``null_param``) change nothing.
    """
    insert_fields = insert_fields or []
    rows = distinct_rows(batch, order).withColumn("_delta", delta)
    good = rows.where(F.col(id_col).isNotNull() & F.col("_delta").isNotNull())
    per_id = good.groupBy(F.col(id_col).alias("_id")).agg(
        F.sum("_delta").alias("_sum"), F.count(F.lit(1)).alias("_rows"),
        F.min_by(F.struct(*insert_fields), order).alias("_first") if insert_fields else F.lit(None).alias("_first"))
    t, b = target.alias("t"), per_id.alias("b")
    j = t.join(b, F.col("t._id") == F.col("b._id"), "full_outer")
    stored = F.col("t._id").isNotNull()
    hit = F.col("b._id").isNotNull()
    cols = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        old = F.col(f"t.`{c}`")
        if c == "_id":
            cols.append(F.coalesce("t._id", "b._id").alias(c))
        elif c == "_version":
            cols.append(F.when(stored, old + F.coalesce("b._rows", F.lit(0))).otherwise(F.col("b._rows")).cast("bigint").alias(c))
        elif c == field:
            cols.append(F.when(stored & hit, F.coalesce(old, F.lit(0)) + F.col("b._sum"))
                        .when(stored, old).otherwise(F.col("b._sum")).cast(dtype).alias(c))
        elif c in insert_fields:
            cols.append(F.when(stored, old).otherwise(F.col(f"b._first.`{c}`")).cast(dtype).alias(c))
        else:
            cols.append(old.alias(c))
    rejected = (_rejects(rows.where(F.col(id_col).isNull()), F.lit("no_id"), id_col, order)
                .unionByName(_rejects(rows.where(F.col(id_col).isNotNull() & F.col("_delta").isNull()),
                                      F.lit("null_param"), id_col, order)))
    return j.select(*cols), rejected


def set_union_update(target: DataFrame, batch: DataFrame, field: str, values: Column, id_col: str = "doc_id",
                     order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Scripted update ``doc[field] = sorted(set(doc[field]) | set(values))`` on existing documents.

    Each distinct row adds one version.  The set is built from distinct
    ``(id, value)`` pairs, deduplicated map-side, so a hot id is spread over
    tasks; only the final set (bounded by the distinct values of one
    document) is assembled per id.  Order of rows does not matter.
    """
    rows = distinct_rows(batch, order).withColumn("_values", values)
    ids = target.select(F.col("_id").alias(id_col))
    keyed = rows.where(F.col(id_col).isNotNull())
    counts = keyed.groupBy(F.col(id_col).alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = (keyed.select(F.col(id_col).alias("_id"), F.explode("_values").alias("_v"))
             .unionByName(target.select("_id", F.explode(field).alias("_v")))
             .where(F.col("_v").isNotNull()).distinct())
    sets = pairs.groupBy("_id").agg(F.array_sort(F.collect_set("_v")).alias("_set"))
    j = target.join(counts, "_id", "left").join(sets, "_id", "left")
    dtype = target.schema[field].dataType
    touched = F.col("_rows").isNotNull()
    new_field = (F.when(touched | F.col(field).isNotNull(), F.coalesce("_set", F.array().cast(dtype)))
                 .otherwise(F.col(field)))
    out = j.select(*[
        (F.col("_version") + F.coalesce("_rows", F.lit(0))).alias("_version") if c == "_version"
        else new_field.cast(dtype).alias(c) if c == field
        else F.col(c)
        for c in target.columns])
    missing = keyed.join(ids, id_col, "left_anti")
    rejected = (_rejects(rows.where(F.col(id_col).isNull()), F.lit("no_id"), id_col, order)
                .unionByName(_rejects(missing, F.lit("document_missing"), id_col, order)))
    return out, rejected


def fields_update(target: DataFrame, batch: DataFrame, sums: dict[str, Column], assigns: list[str],
                  id_col: str = "doc_id", order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Scripted update of several fields of existing documents: ``doc[f] += value`` and ``doc[f] = row[f]``.

    ``sums`` maps a counter to each row's increment; in sums a null counts as
    0, and a counter the target lacks is added, null in documents without rows.
    An assigned field takes the value of the id's last row, nulls included, a
    list whole.  Both are aggregations, so no id's rows are gathered.
    """
    rows = distinct_rows(batch, order)
    per_id = rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max_by(F.struct(*assigns), order).alias("_last"),
        F.struct(*[F.sum(F.coalesce(c, F.lit(0))).alias(f) for f, c in sums.items()]).alias("_sums"))
    hit = F.col("_rows").isNotNull()
    new = {"_version": F.col("_version") + F.coalesce("_rows", F.lit(0))}
    for f in sums:
        old = F.col(f) if f in target.columns else F.lit(None).cast("bigint")
        new[f] = F.when(hit, F.coalesce(old, F.lit(0)) + F.col(f"_sums.`{f}`")).otherwise(old)
    for f in assigns:
        new[f] = F.when(hit, F.col(f"_last.`{f}`")).otherwise(F.col(f))
    docs = target.join(per_id, "_id", "left").withColumns(new).drop("_rows", "_last", "_sums")
    absent = per_id.select(F.col("_id").alias(id_col)).join(target.select(F.col("_id").alias(id_col)), id_col, "left_anti")
    rejected = (_rejects(rows.where(F.col(id_col).isNull()), F.lit("no_id"), id_col, order)
                .unionByName(_rejects(rows.join(absent, id_col, "left_semi"), F.lit("document_missing"), id_col, order)))
    return docs, rejected
