"""Routing rows to collections, by field, by formatted date or by user code.

A target template such as ``"media/{media_type}"`` or
``"catalog-{event_time:YYYY.MM}/{media_type}"`` becomes a Column: literal
parts stay, ``{field}`` is the field's text and ``{field:pattern}`` its UTC
date in the pattern (``YYYY`` meaning the calendar year).  A row whose
field is missing gets a null target and is rejected by the caller.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.functions import dates as D

_PART = re.compile(r"\{([^{}:]+)(?::([^{}]+))?\}")


def template_fields(template: str) -> list[str]:
    return [m.group(1) for m in _PART.finditer(template)]


def route(template: str, fields: dict[str, Column] | None = None) -> Column:
    """Target name from a template; ``fields`` may supply a Column per field (user routing code)."""
    fields = fields or {}
    parts: list[Column] = []
    pos = 0
    for m in _PART.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        name, fmt = m.group(1), m.group(2)
        value = fields.get(name, F.col(name))
        parts.append(D.utc_format(value, D.java_date_pattern(fmt)) if fmt else value.cast("string"))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit(template)


def split_target(target: Column) -> tuple[Column, Column]:
    """``index/type`` into its two parts (type null when absent)."""
    return F.substring_index(target, "/", 1), F.when(target.contains("/"), F.substring_index(target, "/", -1))


def routing_rejects(template: str) -> Column:
    """Reason a row cannot be routed: a missing field, or a field that is empty text."""
    reason = F.lit(None).cast("string")
    for name in reversed(template_fields(template)):
        c = F.col(name)
        reason = F.when(c.isNull(), F.lit("missing_field")).when(c.cast("string") == "", F.lit("empty_target")).otherwise(reason)
    return reason


def existing_only(routed: DataFrame, target: str, known: DataFrame, known_col: str = "index_name") -> tuple[DataFrame, DataFrame]:
    """Split routed rows into those whose target exists and those refused as ``missing_target``.

    ``known`` is the list of existing collections; adaptive execution
    broadcasts it if its measured size allows.
    """
    names = known.select(F.col(known_col).alias("_known")).distinct()
    flagged = routed.join(names, F.col(target) == F.col("_known"), "left").withColumn(
        "_exists", F.col("_known").isNotNull()).drop("_known")
    return flagged.where("_exists").drop("_exists"), flagged.where(~F.col("_exists")).drop("_exists")


def split_assigned(df: DataFrame, *required: str) -> tuple[DataFrame, DataFrame]:
    """Rows that have all the metadata a write needs, and the others with ``reason``, such as ``missing_parent``."""
    names = [F.when(F.col(name).isNull(), F.lit(f"missing_{name.lstrip('_')}")) for name in required]
    flagged = df.withColumn("reason", F.coalesce(*names, F.lit(None).cast("string")))
    return flagged.where("reason IS NULL").drop("reason"), flagged.where("reason IS NOT NULL")


def assign_metadata(df: DataFrame, **fields) -> DataFrame:
    """Set metadata columns (``_id``, ``_parent``, ``_routing``...) from dotted paths, constants or Columns.

    A string is a field path; ``"<value>"`` is a constant; a Column is user code.  A row without the value gets null;
    :func:`split_assigned` parts such rows from the others.
    """
    cols = {}
    for name, src in fields.items():
        if isinstance(src, Column):
            cols[name] = src
        elif isinstance(src, str) and src.startswith("<") and src.endswith(">"):
            cols[name] = F.lit(src[1:-1])
        else:
            cols[name] = F.col(src)
    return df.withColumns(cols)
