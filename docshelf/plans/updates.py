"""Writes with rules of their own: failing on bad rows, internal versions, scripts over several fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.operators import scripts as S
from docshelf.operators import writes as W
from docshelf.plans.writes import artist_batch, artist_meta, artist_target, save_outputs
from docshelf.session import new_folder


def write_or_fail(spark: SparkSession, tables: str) -> DataFrame:
    """The artist batch written by each operation under the default policy, which fails on the first bad row."""
    target, batch, meta = artist_target(spark, tables), artist_batch(spark, tables), artist_meta()
    created, _, exists = W.create_write(target, batch, W.ARTIST_FIELDS, meta=meta)
    writes = {"index": W.index_write(target, batch, W.ARTIST_FIELDS, meta=meta), "create": (created, exists),
              "update": W.update_write(target, batch, W.ARTIST_FIELDS),
              "upsert": W.upsert_write(target, batch, W.ARTIST_FIELDS, meta=meta)}
    folder, report = new_folder(spark, "write_or_fail"), []
    for operation, (docs, rejected) in writes.items():
        try:
            W.save_documents(docs, rejected, f"{folder}/{operation}")
            report.append((operation, "written", 0, None, None, spark.read.parquet(f"{folder}/{operation}").count()))
        except W.UnrecoverableRowError as error:
            report.append((operation, "failed", error.bad_rows, error.first, error.reason, target.count()))
    return spark.createDataFrame(report, "operation string, outcome string, bad_rows bigint, first_seq bigint, "
                                         "reason string, documents bigint")


def optimistic_batch_write(spark: SparkSession, tables: str) -> DataFrame:
    """The artist batches written on condition that nobody has changed a document since its batch read it."""
    docs, rejected = W.optimistic_write(artist_target(spark, tables), artist_batch(spark, tables), W.ARTIST_FIELDS,
                                        meta=artist_meta())
    out = save_outputs(spark, new_folder(spark, "optimistic_batch_write"), collection=docs, rejected=rejected)
    return out["collection"].select("_id", "_version", "name", "url", "plays")


def script_several_fields(spark: SparkSession, tables: str) -> DataFrame:
    """A script that raises two counters, assigns a value and replaces a list in every artist the batch names."""
    docs, rejected = S.fields_update(artist_target(spark, tables), artist_batch(spark, tables),
                                     {"plays": F.col("plays"), "updates": F.lit(1)}, ["url", "tags"])
    out = save_outputs(spark, new_folder(spark, "script_several_fields"), collection=docs, rejected=rejected)
    return out["collection"].select("_id", "_version", "plays", "updates", "url", "tags")


# --- reference SQL ------------------------------------------------------------

_ROWS = """
WITH t AS (SELECT * FROM collection_docs WHERE _index = 'music_2024' AND _type = 'artists'),
r AS (SELECT DISTINCT ON (seq) * FROM doc_writes WHERE doc_type = 'artists')"""

OPTIMISTIC_BATCH_WRITE_SQL = _ROWS + """,
w AS (SELECT *, row_number() OVER (PARTITION BY doc_id, batch_no ORDER BY seq) AS n FROM r WHERE doc_id IS NOT NULL),
b AS (SELECT doc_id, count(*) AS batches, max(batch_no) AS last FROM w WHERE n = 1 GROUP BY doc_id),
l AS (SELECT b.*, w.name, w.url, w.plays FROM b JOIN w ON w.doc_id = b.doc_id AND w.batch_no = b.last AND w.n = 1)
SELECT coalesce(_id, doc_id) AS _id, coalesce(_version, 0) + coalesce(batches, 0) AS _version,
       CASE WHEN doc_id IS NULL THEN t.name ELSE l.name END AS name,
       CASE WHEN doc_id IS NULL THEN t.url ELSE l.url END AS url,
       CASE WHEN doc_id IS NULL THEN t.plays ELSE l.plays END AS plays
FROM t FULL JOIN l ON _id = doc_id
"""

SCRIPT_SEVERAL_FIELDS_SQL = _ROWS + """,
b AS (SELECT doc_id, count(*) AS n, CAST(sum(coalesce(plays, 0)) AS BIGINT) AS plays,
             arg_max(struct_pack(url := url, tags := tags), seq) AS last FROM r WHERE doc_id IS NOT NULL GROUP BY doc_id)
SELECT _id, _version + coalesce(n, 0) AS _version,
       CASE WHEN n IS NULL THEN t.plays ELSE coalesce(t.plays, 0) + b.plays END AS plays, n AS updates,
       CASE WHEN n IS NULL THEN t.url ELSE last.url END AS url, CASE WHEN n IS NULL THEN t.tags ELSE last.tags END AS tags
FROM t LEFT JOIN b ON _id = doc_id
"""

WRITE_OR_FAIL_SQL = _ROWS + """,
n AS (SELECT (SELECT count(*) FROM t) AS stored, (SELECT count(DISTINCT doc_id) FROM r WHERE doc_id NOT IN (SELECT _id FROM t))
             AS fresh, (SELECT count(*) FROM r WHERE doc_id IS NULL) AS loose),
bad AS (
  SELECT 'create' AS operation, seq, 'exists' AS reason FROM r WHERE doc_id IN (SELECT _id FROM t)
    OR seq > (SELECT min(seq) FROM r f WHERE f.doc_id = r.doc_id)
  UNION ALL SELECT 'update', seq, CASE WHEN doc_id IS NULL THEN 'no_id' ELSE 'document_missing' END FROM r
    WHERE doc_id IS NULL OR doc_id NOT IN (SELECT _id FROM t)
  UNION ALL SELECT 'upsert', seq, 'no_id' FROM r WHERE doc_id IS NULL),
f AS (SELECT operation, count(*) AS bad_rows, min(seq) AS first_seq, arg_min(reason, seq) AS reason FROM bad GROUP BY operation)
SELECT o.operation, CASE WHEN bad_rows IS NULL THEN 'written' ELSE 'failed' END AS outcome, coalesce(bad_rows, 0) AS bad_rows,
       first_seq, reason, CASE WHEN bad_rows IS NOT NULL OR o.operation = 'update' THEN stored
                               WHEN o.operation = 'upsert' THEN stored + fresh ELSE stored + fresh + loose END AS documents
FROM (VALUES ('index'), ('create'), ('update'), ('upsert')) o(operation) LEFT JOIN f USING (operation), n
"""
