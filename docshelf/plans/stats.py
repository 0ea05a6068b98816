"""Approximate statistics for sizing writes: distinct ids per target and body size quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.sources.tables import read_table


def approx_distinct_ids_per_target(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct document ids per media/{media_type} target (HyperLogLog++, relative error ``rsd``)."""
    rows = read_table(spark, tables, "doc_writes").where(F.col("media_type").isNotNull() & (F.col("media_type") != ""))
    return rows.groupBy(F.col("media_type").alias("_type")).agg(
        F.approx_count_distinct("doc_id", rsd).cast("double").alias("ids"))


def approx_body_size_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of raw line size in bytes per UTC arrival day."""
    from docshelf.functions.dates import utc_format

    lines = (read_table(spark, tables, "raw_json_docs")
             .select("file_name", "line_no", F.octet_length("body").alias("size"),
                     utc_format("received_at", "yyyy-MM-dd").cast("date").alias("day"))
             .distinct())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "day", "lines", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"))
