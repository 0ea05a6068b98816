"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text.

Texts are equal when they are identical after deleting ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.storage import by_row, read_documents, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
BEGINNING = 64


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def copies_by_row(rows: DataFrame, text: Column) -> DataFrame:
    """``row, keep, group_size`` for every one of ``rows(row, ...)``: the row that stays for its text.

    The first pass stores lengths and a hash of the first characters only.  The second hashes the whole texts of rows that
    share both with another one, so a text with very many copies is dealt out like any other.
    """
    texts = rows.select("row", F.coalesce(F.length(text), F.lit(0)).alias("n_chars"), squeezed(text).alias("body"))
    marked = texts.withColumns({"size": F.octet_length("body"),
                                "begins": F.xxhash64(F.substring("body", 1, BEGINNING))})
    marks = stored(marked.drop("body"), "exact_dedup")
    lengths = stored(marks.groupBy("size").count().filter("count > 1").select("size"), "exact_dedup")
    same_start = stored(marks.join(lengths, "size", "left_semi").groupBy("size", "begins").count().filter("count > 1")
                        .select("size", "begins", F.lit(True).alias("shared")), "exact_dedup")
    marks = marks.join(same_start, ["size", "begins"], "left")
    candidates = marks.filter("shared").select("row")
    hashed = stored(marked.join(candidates, "row", "left_semi")
                    .select("row", "n_chars", F.sha2("body", 256).alias("digest")), "exact_dedup")
    groups = hashed.groupBy("digest").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shortness"), "row")).getField("row").alias("keep"),
        F.count("*").alias("group_size"))
    alone = marks.filter("shared IS NULL").select("row", F.col("row").alias("keep"), F.lit(1).cast("long").alias("group_size"))
    return alone.unionByName(hashed.join(groups, "digest").select("row", "keep", "group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per document: ``doc_id, keep_id, group_size, kept``.

    Of equal texts, the row with the most characters stays, then the one with the smallest id, then any one.  Texts are
    compared by length, then by a hash of their beginning, then by a hash of the whole.

    Null texts, empty texts and texts of white space only are equal.  Documents are told apart by row: of rows that repeat
    an id and a text one stays, and rows without an id are copies like others.  An empty table gives an empty result.
    """
    found = copies_by_row(by_row(docs, id_col), F.col("doc").getField(text_col))
    return found.select(F.col("row.id").alias("doc_id"), F.col("keep.id").alias("keep_id"), "group_size",
                        (F.col("row") == F.col("keep")).alias("kept"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, less those that are copies of a row that stays."""
    rows = by_row(docs, id_col)
    copies = copies_by_row(rows, F.col("doc").getField(text_col)).filter("row <> keep").select("row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the document that stays for its text, and the SHA-256 of its text without white space."""
    rows = by_row(read_documents(spark, tables))
    text = F.col("doc.text")
    return (copies_by_row(rows, text).join(rows.select("row", F.sha2(squeezed(text), 256).alias("text_sha256")), "row")
            .select(F.col("row.id").alias("doc_id"), F.col("keep.id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep")).alias("kept"), "text_sha256"))
