"""Keyed writes: ``(target, batch) -> (new target, rejected rows)``.

A target is a DataFrame of documents keyed by ``_id`` with a ``_version``.
A batch is a DataFrame of write rows with an id column and an order column
(``seq``) that is unique per distinct row; rows that repeat an order value
are copies and count once.

Every operation first reduces the batch to one row per id with a partial
(map-side) aggregation: ``max_by`` picks the last row, ``count(distinct
seq)`` counts distinct rows.  The count is planned as an aggregation on
``(id, seq)`` followed by one on ``id``, so a hot id is spread over all
tasks before it is combined.  The reduced batch then meets the target in
one join on ``_id``; both sides are unique per key there, so the join has
no skew.  Nothing is collected per id except in the explicit grouping
operators.

Rows whose id is null are documents of their own with a generated id
(derived from the order column, so a retried task generates the same id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.functions.json import generated_id

ARTIST_FIELDS = ["name", "url", "tags", "plays", "rating", "links"]


def distinct_rows(batch: DataFrame, order: str = "seq") -> DataFrame:
    """One row per order value (copies of a row count once)."""
    return batch.dropDuplicates([order])


def reduce_by_id(batch: DataFrame, id_col: str, order: str, fields: list[str],
                 ignore_nulls: bool = False, by: list[str] | None = None) -> DataFrame:
    """Per non-null id: the last row's fields (``_new``) and the number of distinct rows (``_rows``).

    With ``ignore_nulls`` each field takes its last non-null value instead.
    ``by`` adds grouping columns (for example a batch number) in front of the id.
    """
    rows = batch.where(F.col(id_col).isNotNull())
    if ignore_nulls:
        new = F.struct(*[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(order))).alias(f) for f in fields])
    else:
        new = F.max_by(F.struct(*fields), order)
    return rows.groupBy(*(by or []), F.col(id_col).alias("_id")).agg(
        new.alias("_new"),
        F.count_distinct(F.col(order)).alias("_rows"),
        F.max(order).alias("_last_order"),
    )


def _body_columns(target: DataFrame) -> list[str]:
    return [c for c in target.columns if not c.startswith("_")]


def _meta_columns(target: DataFrame) -> list[str]:
    return [c for c in target.columns if c.startswith("_") and c not in ("_id", "_version")]


def _new_docs_from_rows(rows: DataFrame, target: DataFrame, fields: list[str], id_expr: Column,
                        version: Column, meta: dict[str, Column] | None = None) -> DataFrame:
    """Build target-shaped documents from batch rows."""
    meta = meta or {}
    cols = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        if c == "_id":
            cols.append(id_expr.cast("string").alias(c))
        elif c == "_version":
            cols.append(version.cast("bigint").alias(c))
        elif c in meta:
            cols.append(meta[c].cast(dtype).alias(c))
        elif c in fields:
            cols.append(F.col(c).cast(dtype).alias(c))
        else:
            cols.append(F.lit(None).cast(dtype).alias(c))
    return rows.select(*cols)


def _null_id_docs(batch: DataFrame, target: DataFrame, id_col: str, order: str, fields: list[str],
                  meta: dict[str, Column] | None) -> DataFrame:
    rows = distinct_rows(batch.where(F.col(id_col).isNull()), order)
    return _new_docs_from_rows(rows, target, fields, generated_id(F.col(order)), F.lit(1), meta)


def _doc_columns(target: DataFrame, fields: list[str], replace_whole: bool, meta: dict[str, Column],
                 version, stored: bool) -> list[Column]:
    """Columns of the new documents; ``stored`` tells whether stored columns ``t.*`` are present."""
    cols = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        old = F.col(f"t.`{c}`") if stored else F.lit(None).cast(dtype)
        hit = F.col("b._id").isNotNull()
        if c == "_id":
            cols.append((F.col("t._id") if stored else F.col("b._id")).alias(c))
        elif c == "_version":
            v = version(old) if version is not None else F.coalesce(old, F.lit(0)) + F.coalesce(F.col("b._rows"), F.lit(0))
            cols.append(v.cast("bigint").alias(c))
        elif c in fields:
            cols.append(F.when(hit, F.col(f"b._new.`{c}`").cast(dtype)).otherwise(old).alias(c))
        elif c.startswith("_"):
            cols.append((old if stored else meta.get(c, F.lit(None)).cast(dtype)).alias(c))
        elif replace_whole:
            cols.append(F.when(hit, F.lit(None).cast(dtype)).otherwise(old).alias(c))
        else:
            cols.append(old.alias(c))
    return cols


def _merge(target: DataFrame, reduced: DataFrame, fields: list[str], how: str, replace_whole: bool,
           meta: dict[str, Column] | None, version=None, small_batch: bool = False) -> DataFrame:
    """Apply the reduced batch to the target; ``how`` is ``left`` (stored ids only) or ``full_outer``.

    By default a full outer join on ``_id``: the reduced batch is already
    hash-partitioned by id, so only the target is shuffled, once.  With
    ``small_batch`` (a batch far smaller than the collection) stored documents
    meet the batch in a left join, which adaptive execution turns into a
    broadcast join by measured size so the collection is not shuffled, and new
    ids come from an anti join against the stored ids alone; the batch is then
    reduced twice.  ``version`` maps the stored ``_version`` column to the new
    one (default: stored, or 0, plus the batch's row count).
    """
    meta = meta or {}
    t, b = target.alias("t"), reduced.alias("b")
    if how not in ("left", "full_outer"):
        raise ValueError(how)
    if how == "left" or small_batch:
        stored = t.join(b, F.col("t._id") == F.col("b._id"), "left").select(
            *_doc_columns(target, fields, replace_whole, meta, version, True))
        if how == "left":
            return stored
        ids = target.select(F.col("_id").alias("_tid"))
        fresh = b.join(ids, F.col("b._id") == F.col("_tid"), "left_anti").alias("b")
        return stored.unionByName(fresh.select(*_doc_columns(target, fields, replace_whole, meta, version, False)))
    joined = t.join(b, F.col("t._id") == F.col("b._id"), "full_outer")
    cols = _doc_columns(target, fields, replace_whole, meta, version, True)
    is_new = F.col("t._id").isNull()
    fresh_cols = {f.name: c for f, c in zip(target.schema.fields,
                                            _doc_columns(target, fields, replace_whole, meta, version, False))}
    out = []
    for f, c in zip(target.schema.fields, cols):
        if f.name == "_id":
            out.append(F.coalesce(F.col("t._id"), F.col("b._id")).alias("_id"))
        elif f.name.startswith("_") and f.name != "_version":
            out.append(F.when(is_new, fresh_cols[f.name]).otherwise(c).alias(f.name))
        else:
            out.append(c)
    return joined.select(*out)


def _rejects(rows: DataFrame, reason: Column, id_col: str, order: str, extra: list[str] | None = None) -> DataFrame:
    cols = [F.col(order), F.col(id_col).alias("doc_id")] + [F.col(e) for e in (extra or [])]
    return rows.select(*cols, reason.alias("reason"))


def index_write(target: DataFrame, batch: DataFrame, fields: list[str], id_col: str = "doc_id",
                order: str = "seq", meta: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Index: each id's document becomes its last row; rows without an id are appended.

    ``_version`` grows by the number of distinct rows written to the id.  The
    whole document is replaced, so body columns the batch does not carry
    become null.  Index rejects nothing; the empty side table keeps the same
    shape as the other writes'.
    """
    reduced = reduce_by_id(batch, id_col, order, fields)
    merged = _merge(target, reduced, fields, "full_outer", True, meta)
    appended = _null_id_docs(batch, target, id_col, order, fields, meta)
    rejected = _rejects(batch.where(F.lit(False)), F.lit(None).cast("string"), id_col, order)
    return merged.unionByName(appended), rejected


def upsert_reduced(target: DataFrame, reduced: DataFrame, fields: list[str],
                   meta: dict[str, Column] | None = None, small_batch: bool = False) -> DataFrame:
    """Upsert of a batch already reduced by :func:`reduce_by_id` (see :func:`_merge` for ``small_batch``)."""
    return _merge(target, reduced, fields, "full_outer", False, meta, small_batch=small_batch)


def upsert_write(target: DataFrame, batch: DataFrame, fields: list[str], id_col: str = "doc_id",
                 order: str = "seq", meta: dict[str, Column] | None = None,
                 ignore_nulls: bool = False) -> tuple[DataFrame, DataFrame]:
    """Upsert: merge the rows into stored documents, insert the rest; rows without an id are rejected.

    A null overwrites unless ``ignore_nulls``; lists are replaced whole.
    Fields the batch does not carry keep their stored values.
    """
    reduced = reduce_by_id(batch, id_col, order, fields, ignore_nulls)
    merged = _merge(target, reduced, fields, "full_outer", False, meta)
    rejected = _rejects(distinct_rows(batch.where(F.col(id_col).isNull()), order), F.lit("no_id"), id_col, order)
    return merged, rejected


def update_write(target: DataFrame, batch: DataFrame, fields: list[str], id_col: str = "doc_id",
                 order: str = "seq", ignore_nulls: bool = False) -> tuple[DataFrame, DataFrame]:
    """Update: merge rows into existing documents only.

    Rejected: rows without an id (``no_id``) and rows whose document does not
    exist (``document_missing``).
    """
    reduced = reduce_by_id(batch, id_col, order, fields, ignore_nulls)
    merged = _merge(target, reduced, fields, "left", False, None)
    ids = target.select(F.col("_id").alias(id_col))
    absent = batch.where(F.col(id_col).isNotNull()).select(id_col).distinct().join(ids, id_col, "left_anti")
    missing = distinct_rows(batch.join(absent, id_col, "left_semi"), order)
    no_id = distinct_rows(batch.where(F.col(id_col).isNull()), order)
    rejected = _rejects(no_id, F.lit("no_id"), id_col, order).unionByName(
        _rejects(missing, F.lit("document_missing"), id_col, order))
    return merged, rejected


def create_outcomes(target: DataFrame, batch: DataFrame, id_col: str = "doc_id", order: str = "seq") -> DataFrame:
    """Outcome of create for each distinct row: ``created`` or ``exists``.

    A row creates its document when its id is null (generated id) or when the
    id is neither stored nor on an earlier row.  The winning row of each id is
    found by aggregation (``min(seq)``) and joined back on ``(id, seq)``, so a
    hot id does not land in one task.
    """
    rows = distinct_rows(batch, order)
    firsts = (rows.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(order).alias(order))
              .join(target.select(F.col("_id").alias(id_col)), id_col, "left_anti")
              .withColumn("_first", F.lit(True)))
    flagged = rows.join(firsts, [id_col, order], "left")
    created = F.col(id_col).isNull() | F.coalesce(F.col("_first"), F.lit(False))
    return flagged.withColumn("outcome", F.when(created, "created").otherwise("exists")).drop("_first")


def create_write(target: DataFrame, batch: DataFrame, fields: list[str], id_col: str = "doc_id",
                 order: str = "seq", meta: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Create: insert new documents only; returns (new target, outcomes, rejected)."""
    outcomes = create_outcomes(target, batch, id_col, order)
    created = outcomes.where(F.col("outcome") == "created")
    id_expr = F.coalesce(F.col(id_col), generated_id(F.col(order)))
    new_docs = _new_docs_from_rows(created, target, fields, id_expr, F.lit(1), meta)
    rejected = _rejects(outcomes.where(F.col("outcome") == "exists"), F.lit("exists"), id_col, order)
    return target.unionByName(new_docs), outcomes.select(order, id_col, "outcome"), rejected


def running_max_before(rows: DataFrame, key: str, order: str, value: str, segment: int = 1 << 16) -> DataFrame:
    """Add ``_prev_max``: the max of ``value`` over earlier rows (by ``order``) of the same key.

    A plain window over ``key`` would put a hot key in one task.  The order
    range is cut into segments: per (key, segment) maxima are small and are
    scanned per key, then each (key, segment) window covers at most
    ``segment`` rows.
    """
    from pyspark.sql import Window as W

    seg = F.floor(F.col(order) / F.lit(segment)).alias("_seg")
    rows = rows.withColumn("_seg", seg)
    per_seg = rows.groupBy(key, "_seg").agg(F.max(value).alias("_seg_max"))
    carry = per_seg.withColumn(
        "_carry", F.max("_seg_max").over(W.partitionBy(key).orderBy("_seg").rowsBetween(W.unboundedPreceding, -1))
    ).select(key, "_seg", "_carry")
    inside = W.partitionBy(key, "_seg").orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    out = rows.join(carry, [key, "_seg"], "left").withColumn("_inside", F.max(value).over(inside))
    return out.withColumn("_prev_max", F.greatest("_carry", "_inside")).drop("_seg", "_carry", "_inside")


def versioned_write(target: DataFrame, batch: DataFrame, fields: list[str], id_col: str = "doc_id",
                    order: str = "seq", version_col: str = "version",
                    version_type: str = "external",
                    meta: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Index conditioned on versions.

    ``external``/``external_gt``: a row applies when its version exceeds the
    id's current version; ``external_gte``: also when equal; ``force``: always.
    The current version starts at the stored ``_version`` (0 if absent) and
    becomes each applied row's version.  An applied row replaces the whole
    document and sets ``_version`` to its version.
    """
    rows = distinct_rows(batch, order)
    ok = rows.where(F.col(id_col).isNotNull() & F.col(version_col).isNotNull())
    stored = target.select(F.col("_id").alias(id_col), F.col("_version").alias("_stored"))
    ranked = running_max_before(ok.select(id_col, order, version_col), id_col, order, version_col)
    ranked = ranked.join(stored, id_col, "left")
    current = F.greatest(F.coalesce("_stored", F.lit(0)), F.coalesce("_prev_max", F.lit(0)))
    if version_type in ("external", "external_gt"):
        applied = F.col(version_col) > current
    elif version_type == "external_gte":
        applied = F.col(version_col) >= current
    elif version_type == "force":
        applied = F.lit(True)
    else:
        raise ValueError(f"unsupported version type {version_type!r}")
    decided = ranked.withColumn("_applied", applied).select(id_col, order, "_applied")
    # The last row that applies is the first with the id's highest version, the last with it, or the last of all.
    last = {"external_gte": [F.col(version_col), F.col(order)], "force": [F.col(order)]}.get(
        version_type, [F.col(version_col), -F.col(order)])
    winners = ok.groupBy(id_col).agg(F.max_by(F.struct(*fields, F.col(version_col).alias("_v")), F.struct(*last)).alias("_new"))
    if version_type != "force":
        above = F.col("_new._v") - F.coalesce("_stored", F.lit(0))
        winners = winners.join(stored, id_col, "left").where(above >= 0 if version_type == "external_gte" else above > 0)
    winners = winners.select(F.col(id_col).alias("_id"), "_new", F.lit(0).alias("_rows"))
    merged = _merge(target, winners, fields, "full_outer", True, meta,
                    version=lambda old: F.coalesce(F.col("b._new._v"), old))
    conflicts = ok.join(decided.where(~F.col("_applied")), [id_col, order], "left_semi")
    rejected = (_rejects(rows.where(F.col(id_col).isNull()), F.lit("no_id"), id_col, order, [version_col])
                .unionByName(_rejects(rows.where(F.col(id_col).isNotNull() & F.col(version_col).isNull()),
                                      F.lit("no_version"), id_col, order, [version_col]))
                .unionByName(_rejects(conflicts, F.lit("version_conflict"), id_col, order, [version_col])))
    return merged, rejected


def optimistic_write(target: DataFrame, batch: DataFrame, fields: list[str], id_col: str = "doc_id",
                     order: str = "seq", batch_col: str = "batch_no",
                     meta: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Index with internal versions: a row applies only if its document still has the version its batch read.

    A batch reads versions before it writes, so of each id and batch the first
    row applies and raises the version by 1; the others conflict.
    """
    rows = distinct_rows(batch, order)
    keyed = rows.where(F.col(id_col).isNotNull())
    winners = keyed.groupBy(F.col(id_col).alias("_id")).agg(
        F.max_by(F.struct(*fields), F.struct(F.col(batch_col), -F.col(order))).alias("_new"),
        F.count_distinct(batch_col).alias("_rows"))
    merged = _merge(target, winners, fields, "full_outer", True, meta)
    firsts = keyed.groupBy(id_col, batch_col).agg(F.min(order).alias(order))
    conflicts = keyed.join(firsts, [id_col, batch_col, order], "left_anti")
    rejected = _rejects(rows.where(F.col(id_col).isNull()), F.lit("no_id"), id_col, order).unionByName(
        _rejects(conflicts, F.lit("version_conflict"), id_col, order))
    return merged, rejected


class UnrecoverableRowError(ValueError):
    """A write met rows that it can't apply; ``bad_rows``, and ``first`` and ``reason`` of the first of them."""

    def __init__(self, bad_rows: int, first: int, reason: str):
        super().__init__(f"{bad_rows} rows can't be written, the first is row {first}: {reason}")
        self.bad_rows, self.first, self.reason = bad_rows, first, reason


def save_documents(docs: DataFrame, rejected: DataFrame, path: str, on_error: str = "fail", order: str = "seq") -> None:
    """Write the result of a keyed write to a new folder.

    By default one rejected row stops the write before any file is written;
    ``on_error="skip"`` leaves rejected rows to the caller.
    """
    if on_error == "fail":
        bad = rejected.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(order, "reason")).alias("first")).first()
        if bad.n:
            raise UnrecoverableRowError(bad.n, bad.first[order], bad.first.reason)
    elif on_error != "skip":
        raise ValueError(f"unknown policy {on_error!r}")
    docs.write.parquet(path)


def diff_collections(before: DataFrame, after: DataFrame, fields: list[str], key: str = "_id") -> DataFrame:
    """Per document: ``added``, ``removed``, ``changed`` or ``unchanged``, and the fields that differ.

    Fields compare null-safely, so a value that becomes null counts as a change.
    """
    b = before.select(key, *[F.col(f).alias(f"_b_{f}") for f in fields])
    a = after.select(key, *[F.col(f).alias(f"_a_{f}") for f in fields]).withColumn("_in_after", F.lit(True))
    j = b.withColumn("_in_before", F.lit(True)).join(a, key, "full_outer")
    changed = F.filter(F.array(*[F.when(~F.col(f"_b_{f}").eqNullSafe(F.col(f"_a_{f}")), F.lit(f)) for f in fields]),
                       lambda x: x.isNotNull())
    kind = (F.when(F.col("_in_before").isNull(), "added").when(F.col("_in_after").isNull(), "removed")
            .when(F.size(changed) > 0, "changed").otherwise("unchanged"))
    return j.select(key, kind.alias("change"),
                    F.when(F.col("_in_before").isNotNull() & F.col("_in_after").isNotNull(), changed)
                    .otherwise(F.array().cast("array<string>")).alias("changed_fields"))
