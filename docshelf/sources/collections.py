"""Reading collections of stored documents.

Stored documents live in one table keyed by ``(_index, _type, _id)``.  A
read names a collection, a list, a pattern or an alias; the matching index
names come from the catalog in a semi join, and a single collection is a
literal filter that Catalyst pushes to the scan.
"""

from __future__ import annotations

import re
import warnings
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.sources.tables import read_table

META_COLUMNS = ["_id", "_index", "_type", "_version", "_routing", "_parent", "_timestamp", "_ttl"]


class MissingCollectionError(LookupError):
    """A read named a collection that does not exist."""


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """All stored documents, read with their declared schema."""
    return read_table(spark, tables, "collection_docs")


def read_collection(spark: SparkSession, tables: str, index: str, type_: str | None = None) -> DataFrame:
    """Documents of ``index/type`` (all types when ``type_`` is None)."""
    cond = F.col("_index") == index
    if type_ is not None:
        cond = cond & (F.col("_type") == type_)
    return documents(spark, tables).where(cond)


def glob_regex(pattern: str) -> str:
    """Regular expression for a name pattern where ``*`` is the only wildcard."""
    return "^" + ".*".join(re.escape(p) for p in pattern.split("*")) + "$"


def resolve_indices(catalog: DataFrame, resource: str, missing_as_empty: bool = False) -> DataFrame:
    """``index_name`` of the members of a comma-separated list of names, ``*`` patterns and aliases.

    Each member is returned once, however many entries name it.  An entry
    without a pattern must name a member, unless ``missing_as_empty``.
    """
    name = F.col("index_name")
    tests = {}
    for part in [p.strip() for p in resource.split(",") if p.strip()]:
        if part == "_all":
            tests[part] = F.lit(True)
        elif "*" in part:
            tests[part] = name.rlike(glob_regex(part))
        else:
            tests[part] = (name == part) | F.coalesce(F.array_contains("aliases", part), F.lit(False))
    named = [p for p in tests if p != "_all" and "*" not in p]
    if named and not missing_as_empty:
        found = catalog.agg(*[F.bool_or(tests[p]) for p in named]).first()
        missing = [p for p, hit in zip(named, found) if not hit]
        if missing:
            raise MissingCollectionError(f"no collection or alias is named {', '.join(missing)}")
    return catalog.where(reduce(or_, tests.values(), F.lit(False))).select("index_name").distinct()


def read_resource(spark: SparkSession, tables: str, resource: str, missing_as_empty: bool = False) -> DataFrame:
    """Read ``indices/type`` where ``indices`` may list names, patterns and aliases.

    Documents equal in body but stored in different indices are all kept.  The
    members come from the catalog in a join, which Spark turns into partition
    pruning where the store is partitioned by index.
    """
    indices, _, type_ = resource.partition("/")
    members = resolve_indices(read_table(spark, tables, "collection_catalog"), indices, missing_as_empty)
    docs = documents(spark, tables)
    if type_:
        docs = docs.where(F.col("_type") == type_)
    return docs.join(members, docs["_index"] == members["index_name"], "left_semi")


def collection_exists(spark: SparkSession, tables: str, index: str) -> bool:
    catalog = read_table(spark, tables, "collection_catalog")
    return not catalog.where(F.col("index_name") == index).isEmpty()


def read_or_empty(spark: SparkSession, tables: str, index: str, type_: str, columns: list[str],
                  missing_as_empty: bool = False) -> DataFrame:
    """Read a collection; a missing one fails unless ``missing_as_empty``."""
    docs = read_collection(spark, tables, index, type_).select(*columns)
    if collection_exists(spark, tables, index):
        return docs
    if not missing_as_empty:
        raise MissingCollectionError(f"collection {index}/{type_} does not exist")
    return spark.createDataFrame([], docs.schema)


def with_metadata(df: DataFrame, keys=("_index", "_type", "_id"), version: bool = True, name: str = "_metadata") -> DataFrame:
    """Attach the document metadata as a string map."""
    pairs = []
    for k in list(keys) + (["_version"] if version else []):
        pairs += [F.lit(k), F.col(k).cast("string")]
    return df.withColumn(name, F.create_map(*pairs))


def keyed_pairs(df: DataFrame, body: list[str], key: str = "_id") -> DataFrame:
    """``(id, document)`` pairs: the body fields packed into one struct."""
    return df.select(F.col(key), F.struct(*body).alias("doc"))


def project_paths(df: DataFrame, paths: list[str], strict: bool = False) -> DataFrame:
    """Keep the requested fields in the requested order.

    A dotted path keeps its parent struct holding only the named children.
    Unknown names are left out with one warning, or fail when ``strict``.
    """
    from docshelf.functions.globs import has_path, select_paths

    known, unknown = [], []
    for p in paths:
        (known if has_path(df.schema, p) else unknown).append(p)
    if unknown:
        msg = f"fields not in the mapping were left out: {', '.join(unknown)}"
        if strict:
            raise LookupError(msg)
        warnings.warn(msg, stacklevel=2)
    return select_paths(df, known)
