"""Routing and ingest jobs: rows to collections by field, by date, by user code, and JSON lines by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions.json import generated_id
from docshelf.operators import ingest as I
from docshelf.operators import routing as R
from docshelf.operators import scripts as S
from docshelf.operators.writes import distinct_rows
from docshelf.session import new_folder
from docshelf.sources import store
from docshelf.sources.tables import read_table


def _index_rows(rows: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Index write of routed rows: per (target, id) the highest-seq row wins; null ids get their own document."""
    keyed = (rows.where(F.col("doc_id").isNotNull()).groupBy(*keys, F.col("doc_id").alias("_id"))
             .agg(F.max_by(F.struct(*fields), "seq").alias("_r")).select(*keys, "_id", "_r.*"))
    loose = rows.where(F.col("doc_id").isNull()).select(*keys, generated_id(F.col("seq")).alias("_id"), *fields)
    return keyed.unionByName(loose)


def save_batch_routed_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """The whole write batch saved into media/{media_type}; rows without the field are rejected."""
    template = "media/{media_type}"
    rows = distinct_rows(read_table(spark, tables, "doc_writes"))
    rows = rows.withColumn("_reason", R.routing_rejects(template))
    index, type_ = R.split_target(R.route(template))
    ok = rows.where(F.col("_reason").isNull()).withColumns({"_index": index, "_type": type_})
    rejected = rows.where(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    docs = _index_rows(ok, ["_index", "_type"], ["name", "url", "plays"])
    folder = new_folder(spark, "save_batch_routed_by_type")
    store.by_partition(docs, ["_index", "_type"]).write.partitionBy("_index", "_type").parquet(f"{folder}/collections")
    rejected.write.parquet(f"{folder}/rejected")
    back = spark.read.schema(docs.schema).parquet(f"{folder}/collections")
    return back.select("_type", "_id", "name", "url", "plays")


def route_by_type_and_month(spark: SparkSession, tables: str) -> DataFrame:
    """The write batch routed to catalog-{event_time:YYYY.MM}/{media_type}; documents and rows per target."""
    template = "catalog-{event_time:YYYY.MM}/{media_type}"
    rows = distinct_rows(read_table(spark, tables, "doc_writes")).withColumn("_reason", R.routing_rejects(template))
    index, type_ = R.split_target(R.route(template))
    ok = rows.where(F.col("_reason").isNull()).withColumns({"_index": index, "_type": type_})
    rejected = rows.where(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    folder = new_folder(spark, "route_by_type_and_month")
    store.by_partition(ok.drop("_reason"), ["_index", "_type"]).write.partitionBy("_index", "_type").parquet(f"{folder}/routed")
    rejected.write.parquet(f"{folder}/rejected")
    routed = spark.read.schema(ok.drop("_reason").schema).parquet(f"{folder}/routed")
    return routed.groupBy("_index", "_type").agg(
        (F.count_distinct("doc_id") + F.count_if(F.col("doc_id").isNull())).alias("documents"),
        F.count(F.lit(1)).alias("rows"))


def custom_extractor_router(spark: SparkSession, tables: str) -> DataFrame:
    """Write the batch with id, target and script parameters computed by user code.

    The user code here: the id is the document type and id joined by a colon;
    the target is ``media-`` plus the media type trimmed and lower-cased, or
    ``media-unsorted`` when it is blank; the parameters carry the plays delta
    and the rating scaled to 0-100.
    """
    rows = distinct_rows(read_table(spark, tables, "doc_writes"))
    media = F.lower(F.trim("media_type"))
    rows = R.assign_metadata(
        rows,
        _id=F.when(F.col("doc_id").isNotNull(), F.concat_ws(":", "doc_type", "doc_id")),
        _index=R.route("media-{m}", {"m": F.when(F.coalesce(media, F.lit("")) == "", "unsorted").otherwise(media)}),
        _type="doc_type",
    ).withColumn("params", S.bind_params({"delta": F.col("plays"), "score": F.round(F.col("rating") * 20)}))
    keyed = (rows.where(F.col("_id").isNotNull()).groupBy("_index", "_type", "_id")
             .agg(F.max_by(F.struct("name", "plays", "params"), "seq").alias("_r"))
             .select("_index", "_type", "_id", "_r.*"))
    loose = rows.where(F.col("_id").isNull()).select("_index", "_type", generated_id(F.col("seq")).alias("_id"),
                                                      "name", "plays", "params")
    docs = keyed.unionByName(loose)
    folder = new_folder(spark, "custom_extractor_router")
    store.by_partition(docs, ["_index", "_type"]).write.partitionBy("_index", "_type").parquet(folder)
    return spark.read.schema(docs.schema).parquet(folder).select("_index", "_type", "_id", "name", "plays", "params")


def ingest_lines(spark: SparkSession, tables: str, job: str) -> dict[str, DataFrame]:
    """Ingest the raw lines: documents partitioned by daily collection, and the quarantine table.

    The classified lines feed both outputs, so they are persisted for the two
    writes (recomputed from the input if an executor is lost).
    """
    from pyspark import StorageLevel

    classified = I.classify_lines(read_table(spark, tables, "raw_json_docs")).persist(StorageLevel.MEMORY_AND_DISK)
    docs, quarantine = I.ingest_classified(classified)
    folder = new_folder(spark, job)
    try:
        store.by_partition(docs, ["_index"]).write.partitionBy("_index").parquet(f"{folder}/collections")
        quarantine.write.parquet(f"{folder}/quarantine")
    finally:
        classified.unpersist()
    return {"docs": spark.read.schema(docs.schema).parquet(f"{folder}/collections"),
            "quarantine": spark.read.parquet(f"{folder}/quarantine")}


def json_ingest_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Raw JSON lines loaded into daily collections ingest-yyyy.MM.dd, bad lines quarantined."""
    return ingest_lines(spark, tables, "json_ingest_by_day")["docs"].select("_index", "_id", "body")


def daily_collection_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and total UTF-8 body bytes of each daily collection after ingest."""
    docs = ingest_lines(spark, tables, "daily_collection_sizes")["docs"]
    return docs.groupBy("_index").agg(F.count(F.lit(1)).alias("documents"),
                                      F.sum(F.octet_length("body")).cast("bigint").alias("bytes"))


def ingest_file_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Raw JSON lines loaded into daily collections, with what became of every row of each file.

    A file's rows are its repeated, quarantined, replaced and stored ones.
    """
    from pyspark import StorageLevel

    classified = I.classify_lines(read_table(spark, tables, "raw_json_docs")).persist(StorageLevel.MEMORY_AND_DISK)
    docs = (classified.where("reason IS NULL").groupBy("_index", "_id")
            .agg(F.max_by(F.struct("file_name", "body"), F.struct(*I.ARRIVAL_ORDER)).alias("last")).select("_index", "_id", "last.*"))
    lines = classified.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"), F.max("reason").alias("reason"))
    folder = new_folder(spark, "ingest_file_balance")
    try:
        stored = store.write(spark, f"{folder}/collections", docs, ["_index"])
        lines.write.parquet(f"{folder}/lines")
    finally:
        classified.unpersist()
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
    lines.where("reason IS NOT NULL").select("file_name", "line_no", "reason").write.parquet(f"{folder}/quarantine")
    kinds = ["not_json", "bad_timestamp", "bad_id"]
    read = lines.groupBy("file_name").agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("repeated"),
        *[F.count_if(F.col("reason") == k).alias(k) for k in kinds], F.count_if(F.col("reason").isNull()).alias("accepted"))
    kept = stored.groupBy("file_name").agg(F.count(F.lit(1)).alias("stored"), F.sum(F.octet_length("body")).alias("bytes"))
    won = F.coalesce("stored", F.lit(0))
    return read.join(kept, "file_name", "left").select(
        "file_name", "rows", "repeated", *kinds, (F.col("accepted") - won).alias("replaced"), won.alias("stored"),
        F.coalesce("bytes", F.lit(0)).alias("bytes"))


def write_existing_targets_only(spark: SparkSession, tables: str) -> DataFrame:
    """JSON lines routed to daily collections with creation off: lines to missing targets are refused.

    Routing needs only a JSON object with an accepted @timestamp; of the lines
    routed to an existing collection, those with a usable id are written.
    """
    from pyspark import StorageLevel

    lines = read_table(spark, tables, "raw_json_docs")
    classified = I.classify_lines(lines).where(F.col("reason").isNull() | (F.col("reason") == "bad_id"))
    routed = (classified.select("_index", "file_name", "line_no", "_id", "body", "received_at", "reason").distinct()
              .persist(StorageLevel.MEMORY_AND_DISK))
    catalog = read_table(spark, tables, "collection_catalog")
    accepted, refused = R.existing_only(routed, "_index", catalog)
    folder = new_folder(spark, "write_existing_targets_only")
    try:
        docs = (accepted.where(F.col("reason").isNull()).groupBy("_index", "_id")
                .agg(F.max_by("body", F.struct(*I.ARRIVAL_ORDER)).alias("body")))
        store.by_partition(docs, ["_index"]).write.partitionBy("_index").parquet(f"{folder}/collections")
        refused.select("file_name", "line_no", "_index", F.lit("missing_target").alias("reason")).write.parquet(
            f"{folder}/refused")
        known = (catalog.select(F.col("index_name").alias("_index")).distinct()
                 .withColumn("exists", F.lit(True)))
        counts = routed.groupBy("_index").agg(F.count(F.lit(1)).alias("lines"))
        (counts.join(known, "_index", "left")
         .select("_index", "lines", F.coalesce("exists", F.lit(False)).alias("exists"))
         .write.parquet(f"{folder}/report"))
    finally:
        routed.unpersist()
    return spark.read.parquet(f"{folder}/report")


# --- reference SQL ------------------------------------------------------------

ROUTE_BY_TYPE_AND_MONTH_SQL = """
WITH b AS (SELECT DISTINCT * FROM doc_writes
           WHERE event_time IS NOT NULL AND media_type IS NOT NULL AND media_type <> '')
SELECT 'catalog-' || strftime(timezone('UTC', event_time), '%Y.%m') AS _index, media_type AS _type,
       count(DISTINCT doc_id) + count(*) FILTER (WHERE doc_id IS NULL) AS documents, count(*) AS rows
FROM b GROUP BY 1, 2
"""

_LINES = """
WITH l AS (SELECT DISTINCT file_name, line_no, body, received_at FROM raw_json_docs),
o0 AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS bj FROM l),
o AS (SELECT *, coalesce(json_type(bj) = 'OBJECT', false) AS obj FROM o0),
x AS (SELECT *, json_type(bj, '$."@timestamp"') AS tt, json_extract_string(bj, '$."@timestamp"') AS ts_s,
             json_type(bj, '$."@id"') AS it, json_extract_string(bj, '$."@id"') AS id_s,
             CAST(json_extract(bj, '$."@id"') AS VARCHAR) AS id_j FROM o),
y AS (SELECT *, {date} AS ts FROM x)
SELECT file_name, line_no, body, received_at,
       CASE WHEN NOT obj THEN 'not_json' WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN it = 'VARCHAR' AND regexp_full_match(id_s, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]*') THEN 'bad_id' END AS reason,
       'ingest-' || strftime(timezone('UTC', ts), '%Y.%m.%d') AS _index,
       CASE WHEN it IS NULL OR it = 'NULL' THEN 'auto-' || substr(sha256(file_name || chr(1) || CAST(line_no AS VARCHAR)), 1, 32)
            WHEN it = 'VARCHAR' THEN id_s ELSE id_j END AS _id
FROM y
"""


def _lines_sql() -> str:
    from docshelf.plans.documents import json_date_sql

    return _LINES.format(date=json_date_sql("tt", "ts_s"))


DAILY_COLLECTION_SIZES_SQL = f"""
SELECT _index, count(*) AS documents, sum(strlen(body)) AS bytes FROM (
  SELECT _index, _id, arg_max(body, struct_pack(r := received_at, f := file_name, n := line_no)) AS body
  FROM ({_lines_sql()}) WHERE reason IS NULL GROUP BY _index, _id) GROUP BY _index
"""

WRITE_EXISTING_TARGETS_ONLY_SQL = f"""
SELECT _index, count(*) AS lines, _index IN (SELECT index_name FROM collection_catalog) AS exists
FROM ({_lines_sql()}) WHERE reason IS NULL OR reason = 'bad_id' GROUP BY _index
"""

SAVE_BATCH_ROUTED_BY_TYPE_SQL = """
WITH b AS (SELECT DISTINCT * FROM doc_writes WHERE media_type IS NOT NULL AND media_type <> '')
SELECT media_type AS _type, doc_id AS _id, arg_max(struct_pack(n := name, u := url, p := plays), seq).n AS name,
       arg_max(struct_pack(n := name, u := url, p := plays), seq).u AS url,
       arg_max(struct_pack(n := name, u := url, p := plays), seq).p AS plays
FROM b WHERE doc_id IS NOT NULL GROUP BY media_type, doc_id
UNION ALL
SELECT media_type, 'auto-' || substr(sha256(CAST(seq AS VARCHAR)), 1, 32), name, url, plays FROM b WHERE doc_id IS NULL
"""

INGEST_FILE_BALANCE_SQL = f"""
WITH l AS ({_lines_sql()}),
     w AS (SELECT arg_max(struct_pack(f := file_name, b := body), struct_pack(r := received_at, f := file_name, n := line_no)) AS w
           FROM l WHERE reason IS NULL GROUP BY _index, _id),
     s AS (SELECT w.f AS file_name, count(*) AS stored, sum(strlen(w.b)) AS bytes FROM w GROUP BY ALL),
     r AS (SELECT file_name, count(*) AS n FROM raw_json_docs GROUP BY ALL)
SELECT file_name, any_value(r.n) AS rows, any_value(r.n) - count(*) AS repeated, count(*) FILTER (reason = 'not_json') AS not_json,
       count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp, count(*) FILTER (reason = 'bad_id') AS bad_id,
       count(*) FILTER (reason IS NULL) - coalesce(any_value(stored), 0) AS replaced, coalesce(any_value(stored), 0) AS stored,
       coalesce(any_value(bytes), 0)::BIGINT AS bytes
FROM l JOIN r USING (file_name) LEFT JOIN s USING (file_name) GROUP BY file_name
"""

JSON_INGEST_BY_DAY_SQL = f"""
SELECT _index, _id, arg_max(body, struct_pack(r := received_at, f := file_name, n := line_no)) AS body
FROM ({_lines_sql()}) WHERE reason IS NULL GROUP BY _index, _id
"""
