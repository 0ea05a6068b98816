"""Ingesting raw JSON lines into daily collections.

A line becomes a document of ``ingest-yyyy.MM.dd`` (the UTC day of its
``@timestamp``) with ``_id`` taken from ``@id``.  Lines that are not JSON
objects, lack an accepted timestamp or carry a blank id are quarantined.
For each ``(_index, _id)`` the line last in arrival order wins; that is a
``max_by`` aggregation, so copies of a line need no separate pass and a hot
id is combined map-side.  Bodies pass through as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions import dates as D
from docshelf.functions import json as J
from docshelf.operators.documents import coerce_date

ARRIVAL_ORDER = ["received_at", "file_name", "line_no"]


def classify_lines(lines: DataFrame, index_prefix: str = "ingest-", day_pattern: str = "yyyy.MM.dd") -> DataFrame:
    """Add ``_index``, ``_id`` and ``reason`` (null for accepted lines) to raw lines."""
    df = lines.withColumn("_v", J.parse("body"))
    df, x = J.staged(df, {"ts": (F.col("_v"), ("@timestamp",)), "id": (F.col("_v"), ("@id",))})
    ts = F.when(x["ts"].k.isin("number", "string"), coerce_date(x["ts"])[0])
    idv = x["id"]
    has_id = idv.x.isNotNull() & (idv.k != "null")
    blank_id = (idv.k == "string") & idv.s.rlike(r"^\p{IsWhite_Space}*$")
    df = df.withColumns({"_ts": ts, "_is_obj": J.kind("_v") == "object"})
    reason = (F.when(~F.coalesce(F.col("_is_obj"), F.lit(False)), "not_json")
              .when(F.col("_ts").isNull(), "bad_timestamp")
              .when(blank_id, "bad_id"))
    out = df.withColumns({
        "reason": reason,
        "_index": F.concat(F.lit(index_prefix), D.utc_format("_ts", day_pattern)),
        "_id": F.when(has_id, J.as_string(idv)).otherwise(J.generated_id(F.col("file_name"), F.col("line_no"))),
    })
    return J.drop_staged(out).drop("_v", "_is_obj")


def ingest(lines: DataFrame, **kw) -> tuple[DataFrame, DataFrame]:
    """``(documents, quarantine)``: documents ``(_index, _id, body)`` and bad lines with a reason."""
    return ingest_classified(classify_lines(lines, **kw))


def ingest_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`ingest` for lines already passed through :func:`classify_lines`."""
    docs = (classified.where(F.col("reason").isNull())
            .groupBy("_index", "_id")
            .agg(F.max_by("body", F.struct(*ARRIVAL_ORDER)).alias("body")))
    quarantine = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason").distinct()
    return docs, quarantine
