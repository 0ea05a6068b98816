"""Micro-batch sinks that a replay cannot double."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from docshelf.session import list_children, matching, path_exists
from docshelf.sources.store import by_partition


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def write_once(spark: SparkSession, root: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch's rows to its own folder unless a previous attempt already committed it.

    An attempt that died half-way leaves an uncommitted folder; the retry
    writes beside it under a fresh name and readers ignore uncommitted folders.
    """
    done = committed_folder(spark, root, batch_id)
    if done is not None:
        return done
    folder = batch_folder(root, batch_id)
    if path_exists(spark, folder):
        folder = f"{folder}.retry-{uuid.uuid4().hex}"
    writer = by_partition(df, partition_by or []).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def batch_number(folder: str) -> int:
    return int(folder.rsplit("batch=", 1)[1].split(".")[0])


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """One committed folder per batch id (the first in name order when attempts raced)."""
    seen: dict[int, str] = {}
    for n in list_children(spark, root):
        if n.startswith("batch=") and committed(spark, f"{root}/{n}"):
            seen.setdefault(batch_number(n), f"{root}/{n}")
    return [seen[k] for k in sorted(seen)]


def read_folders(spark: SparkSession, root: str, folders: list[str], schema) -> DataFrame:
    """The rows of some micro-batches below ``root``, with the columns of ``schema`` (empty when there are none)."""
    empty = spark.createDataFrame([], schema)
    if not folders:
        return empty
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*empty.columns)


def read_committed(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of every committed micro-batch folder (empty when there is none)."""
    return read_folders(spark, root, committed_folders(spark, root), schema)


def committed_folder(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The committed folder of one batch id (its first attempt or a retry), or None; other batches are not looked at."""
    folder = batch_folder(root, batch_id)
    if committed(spark, folder):
        return folder
    retries = matching(spark, f"{folder}.retry-*") if path_exists(spark, folder) else []
    return next((f for f in retries if committed(spark, f)), None)


def latest_committed(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The committed folder of the highest micro-batch id (below ``before`` when given)."""
    best = None
    for f in committed_folders(spark, root):
        bid = batch_number(f)
        if before is not None and bid >= before:
            continue
        if best is None or bid >= best[0]:
            best = (bid, f)
    return best[1] if best else None
