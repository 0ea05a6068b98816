"""From raw documents to training sequences, stage by stage.

Every stage takes what the one before has kept.  Between stages the documents are written as Parquet and read again, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshelf.llm import decontamination, exact_dedup, language, near_dedup, packing
from docshelf.llm.storage import read_documents, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops texts without words of a known language."""
    return language.in_known_language(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold items of the benchmark table."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Returns the token ids of every piece with its place in a training sequence."""
    return packing.pack(docs, packing.vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus_{name}")
    return docs
