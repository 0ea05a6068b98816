"""Finding licences by the digest of their canonical text.

Case, punctuation, white space, copyright lines and equivalent spellings don't count.  Entire texts are looked up: that
of a document, every line of it, since a notice is a text of its own, and every run of paragraphs, such as the licence at
the end of a description or the header of a source file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.licence_texts import KNOWN
from docshelf.llm.storage import id_and_text, read_documents

#: Words that follow 'copyright' or '(c)' at the start of a line within a licence, also in capitals.
_IN_TEXTS = (r"(?:holders?|owners?|notices?|laws?|licen[sc]es?|interests?|statements?|disclaimers?|treaty|treaties|and|or|in|on|to|of"
             r"|is|as|for|with|resulting|permission|you|your|under|any|if|all|each|this|that|no|an?|it|use|where|when)\b")
#: A line that says who holds the copyright, and since when: a sign, a year, a blank to fill in or a name must follow.
COPYRIGHT_LINE = (r"(?mi)^[^\p{L}\n(©]*+(?:©|(?:copyright\b|\(c\))[ \t:,.-]*+"
                  rf"(?:\(c\)|©|[0-9<\[{{]|by\b|copyright\b|(?!{_IN_TEXTS})(?-i:\p{{Lu}})))[^\n]*$")
#: Spellings that mean the same, after punctuation has become a blank.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "favour": "favor",
    "non infringement": "noninfringement", "copyright owner": "copyright holder", "http ": "https ", "all rights reserved": "",
    "  ": " ",
}


def _respelled(text: Column) -> Column:
    for old, new in SPELLINGS.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def canonical(text: Column) -> Column:
    """The canonical form of a text, in which line ends still stand."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    return _respelled(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def lines_of(text: Column) -> Column:
    """Every line of a canonical text that has words, as an array."""
    return _with_words(F.split(text, "\n"))


def paragraphs_of(text: Column) -> Column:
    """Every paragraph of a canonical text as one line; a spelling of several words can have stood on two."""
    text = F.regexp_replace(F.regexp_replace(text, r"\n *\n[ \n]*", "\r"), " *\n *", " ")
    return _with_words(F.split(_respelled(text), "\r"))


def _with_words(parts: Column) -> Column:
    return F.filter(F.transform(parts, lambda part: F.trim(part)), lambda part: part != "")


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """``licence, text_id, part, parts, digest`` of the known texts: part -1 is the whole text, the others its paragraphs."""
    table = spark.createDataFrame(texts, "licence string, text string").select(
        "licence", paragraphs_of(canonical(F.col("text"))).alias("paragraphs"))
    table = table.withColumn("text_id", F.sha2(F.array_join("paragraphs", " "), 256)).dropDuplicates(["licence", "text_id"])
    size = F.size("paragraphs").alias("parts")
    whole = table.select("licence", "text_id", F.lit(-1).alias("part"), size, F.col("text_id").alias("digest"))
    return whole.unionByName(table.select("licence", "text_id", size, F.posexplode("paragraphs").alias("part", "text")).select(
        "licence", "text_id", "part", "parts", F.sha2("text", 256).alias("digest")))


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, licence, whole_text, lines, passage`` for every document and licence found in it.

    ``whole_text`` tells that the document is the licence's text and nothing else, ``lines`` how many of its lines are,
    and ``passage`` that a run of its paragraphs is.  Only digests leave the scan, and only those found are grouped.  Spark
    sends the known digests to all tasks if their measured size allows.

    Null and empty texts and texts of copyright lines only hold no licence.  A null id is kept, and rows that repeat an
    id count together.  An empty table gives an empty result.
    """
    def piece(kind: str, place: Column, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), place.alias("place"), text.alias("text"))

    texts = id_and_text(docs, id_col, text_col).select(
        "doc_id", F.xxhash64("text").alias("content"), canonical(F.col("text")).alias("text"))
    texts = texts.select("doc_id", "content", lines_of(F.col("text")).alias("lines"),
                         paragraphs_of(F.col("text")).alias("paragraphs"))
    pieces = F.concat(F.array(piece("whole", F.lit(-1), F.array_join("paragraphs", " "))),
                      F.transform("lines", lambda line: piece("line", F.lit(-1), line)),
                      F.transform("paragraphs", lambda text, place: piece("paragraph", place, text)))
    found = (texts.filter(F.size("paragraphs") > 0).select("doc_id", "content", F.inline(pieces))
             .select("doc_id", "content", "kind", "place", F.sha2("text", 256).alias("digest"))
             .join(known, "digest").filter((F.col("kind") == "paragraph") == (F.col("part") >= 0)))
    # Paragraphs of one known text that stand in its order have the same distance from their places in it.
    runs = found.groupBy("doc_id", "licence", "content", "kind", "text_id", "parts",
                         (F.col("place") - F.col("part")).alias("start")).agg(
                             F.count("*").alias("pieces"), F.count_distinct("part").alias("found"))
    complete = (F.col("kind") != "paragraph") | (F.col("found") == F.col("parts"))
    return runs.filter(complete).groupBy("doc_id", "licence").agg(
        F.bool_or(F.col("kind") == "whole").alias("whole_text"),
        F.coalesce(F.sum(F.when(F.col("kind") == "line", F.col("pieces"))), F.lit(0)).alias("lines"),
        F.bool_or(F.col("kind") == "paragraph").alias("passage"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that is or names a known licence."""
    return find_licences(read_documents(spark, tables), known_licences(spark))
