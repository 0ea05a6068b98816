"""Collections saved as numbered Parquet versions.

A saved collection is a folder of versions ``v=000001``, ``v=000002``...; a
version is visible once its ``_SUCCESS`` marker exists, and a read takes the
highest visible one.  Writing a new version never touches the previous one,
so a failed job leaves the collection as it was, and a job never overwrites
the files it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.session import list_children, path_exists


class SaveModeError(RuntimeError):
    """Save mode ``error`` met a collection that already holds documents."""


def _versions(spark: SparkSession, path: str, committed_only: bool = True) -> list[int]:
    out = []
    for name in list_children(spark, path):
        if name.startswith("v=") and (not committed_only or path_exists(spark, f"{path}/{name}/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def current(spark: SparkSession, path: str) -> str | None:
    versions = _versions(spark, path)
    return f"{path}/v={versions[-1]:06d}" if versions else None


def read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The current version of a saved collection, or None when nothing was saved."""
    folder = current(spark, path)
    if folder is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def by_partition(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Deal the rows out by the columns that a write is partitioned by, so that files follow the data's size.

    Without it every task writes a file to every partition.  Spark splits large partitions and merges small ones.
    """
    return docs.hint("rebalance", *[F.col(c) for c in columns]) if columns else docs


def write(spark: SparkSession, path: str, docs: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Save ``docs`` as the next version and return it as read back from storage.

    The number follows every existing attempt, committed or not, so a version
    left half-written by a failed job is never reused or removed.
    """
    versions = _versions(spark, path, committed_only=False)
    folder = f"{path}/v={(versions[-1] + 1 if versions else 1):06d}"
    writer = by_partition(docs, partition_by or []).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return spark.read.schema(docs.schema).option("basePath", folder).parquet(folder)


def save(spark: SparkSession, path: str, docs: DataFrame, mode: str, keyed_append=None) -> str:
    """Save with a Spark save mode, judged on documents rather than files.

    ``append`` applies ``keyed_append(current, docs)`` (a keyed write) when
    given, else adds the rows; ``overwrite`` makes ``docs`` the new version;
    ``error`` fails and ``ignore`` skips when the collection holds documents.
    Returns ``written`` or ``skipped``.
    """
    existing = read(spark, path)
    empty = existing is None or existing.isEmpty()
    if mode == "error" and not empty:
        raise SaveModeError(f"collection at {path} is not empty")
    if mode == "ignore" and not empty:
        return "skipped"
    if mode == "append" and existing is not None:
        docs = keyed_append(existing, docs) if keyed_append else existing.unionByName(docs)
    elif mode not in ("append", "overwrite", "error", "ignore"):
        raise ValueError(f"unknown save mode {mode!r}")
    write(spark, path, docs)
    return "written"
