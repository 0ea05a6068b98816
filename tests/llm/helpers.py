"""Small document tables for the tests of this folder."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, keep_id string, _part double"

#: Nulls, empty and blank texts, repeated rows, a long text and a null id.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "plain words here"), (4, "plain words here"), (5, "plain  words\nhere"),
       (6, "word " * 50_000), (None, "no id"), (7, "١٢٣ \U0001f600 \u0000 ﬁn")]


def documents(spark, rows):
    """Documents with the usual columns and some whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 7, "x", None) for i, t in rows], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}
