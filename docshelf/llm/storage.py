"""Shared steps of the operators: reading documents, storing intermediate tables, gapless numbering."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshelf.session import new_folder


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names, so that other columns of ``docs`` can have any name."""
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs the tasks that read the table, not the work that made it.
    """
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_row(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc, row`` for every row: all its columns, and a key of its own, the same whenever the rows are read.

    Keys have the order of the ids, rows without one last, so that null and repeated ids need no care.  They are made of
    the place in the Parquet files that ``docs`` is read from; other tables are stored first.
    """
    doc = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    try:
        return docs.select(doc, _row_key(docs[id_col], F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")))
    except AnalysisException:
        kept = stored(docs.select(doc, F.monotonically_increasing_id().alias("place")), "rows")
        return kept.select("doc", _row_key(F.col("doc").getField(id_col), F.lit(0).cast("long"), F.col("place")))


def _row_key(doc_id: Column, file: Column, place: Column) -> Column:
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), file.alias("file"), place.alias("place")).alias("row")


def parts_of(spark: SparkSession) -> int:
    """How finely this session deals out data; numbering uses as many windows per value."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, by: list[str], part: Column, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each value of ``by`` from 0 without gaps.

    ``part`` deals the rows of one value out to several windows, whose sizes, summed in order, give each window's
    first number; so no task holds all rows of a value.  ``order`` must tell all rows of a window apart.
    """
    df = df.withColumn("_part", part)
    window = Window.partitionBy(*by, "_part")
    sizes = df.groupBy(*by, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*by, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (df.withColumn("_row", F.row_number().over(window.orderBy(*order)))
            .join(starts, [*by, "_part"])
            .withColumn(name, (F.col("_start") + F.col("_row") - 1).cast("long"))
            .drop("_part", "_start", "_row"))
