"""Write jobs: keyed writes of the artist batch into stored collections.

The target is ``music_2024/artists`` of the stored documents; the batch is
the ``artists`` rows of ``doc_writes``, applied in ``seq`` order.  Each job
writes the new collection (and its side table of rejected rows) to a new
folder below the work root, never over its input, and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions import dates as D
from docshelf.functions.json import generated_id
from docshelf.operators import scripts as S
from docshelf.operators import writes as W
from docshelf.session import new_folder, stable_folder
from docshelf.sources import store
from docshelf.sources.collections import read_collection
from docshelf.sources.parts import PartedCollection
from docshelf.sources.tables import read_table, table_path
from docshelf.streaming import sinks

ARTISTS = ("music_2024", "artists")
ARTIST_COLUMNS = ["_id", "_version", "name", "url", "tags", "plays", "rating", "links", "description"]


def artist_meta() -> dict:
    """Metadata of documents created in music_2024/artists."""
    return {"_index": F.lit("music_2024"), "_type": F.lit("artists")}


def artist_target(spark: SparkSession, tables: str) -> DataFrame:
    return read_collection(spark, tables, *ARTISTS)


def artist_batch(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "doc_writes").where(F.col("doc_type") == "artists")


def save_outputs(spark: SparkSession, folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each named DataFrame below ``folder`` and read them back."""
    out = {}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
        out[name] = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
    return out


def index_batch_last_wins(spark: SparkSession, tables: str) -> DataFrame:
    """Index the artist batch: each id's document becomes its last row; rows without id are appended."""
    docs, rejected = W.index_write(artist_target(spark, tables), artist_batch(spark, tables), W.ARTIST_FIELDS,
                                   meta=artist_meta())
    out = save_outputs(spark, new_folder(spark, "index_batch_last_wins"), collection=docs)
    return out["collection"].select(*ARTIST_COLUMNS)


def create_batch_new_only(spark: SparkSession, tables: str) -> DataFrame:
    """Create documents from the artist batch; existing or repeated ids are rejected as 'exists'."""
    docs, outcomes, rejected = W.create_write(artist_target(spark, tables), artist_batch(spark, tables),
                                              W.ARTIST_FIELDS, meta=artist_meta())
    out = save_outputs(spark, new_folder(spark, "create_batch_new_only"), collection=docs, rejected=rejected,
                       outcomes=outcomes)
    return out["outcomes"]


def update_batch_existing_only(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the artist batch into existing documents; rows without id or document are rejected."""
    docs, rejected = W.update_write(artist_target(spark, tables), artist_batch(spark, tables), W.ARTIST_FIELDS)
    out = save_outputs(spark, new_folder(spark, "update_batch_existing_only"), collection=docs, rejected=rejected)
    return out["collection"].select(*ARTIST_COLUMNS)


def upsert_artists(spark: SparkSession, tables: str, job: str) -> dict[str, DataFrame]:
    docs, rejected = W.upsert_write(artist_target(spark, tables), artist_batch(spark, tables), W.ARTIST_FIELDS,
                                    meta=artist_meta())
    return save_outputs(spark, new_folder(spark, job), collection=docs, rejected=rejected)


def upsert_batch_into_collection(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the artist batch: merge into stored documents, insert the rest."""
    return upsert_artists(spark, tables, "upsert_batch_into_collection")["collection"].select(*ARTIST_COLUMNS)


def upsert_then_search(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the artist batch, then run the prefix search on the written collection."""
    from docshelf.functions import predicates as P
    from docshelf.plans.search import count_by

    docs = upsert_artists(spark, tables, "upsert_then_search")["collection"]
    hits = docs.where(P.range_("plays", gte=10) & P.prefix("name", "ka"))
    return count_by(hits, "genre")


def versioned_batch_write(spark: SparkSession, tables: str) -> DataFrame:
    """Index the artist batch with external versions; lower or equal versions are conflicts."""
    docs, rejected = W.versioned_write(artist_target(spark, tables), artist_batch(spark, tables), W.ARTIST_FIELDS,
                                       meta=artist_meta())
    out = save_outputs(spark, new_folder(spark, "versioned_batch_write"), collection=docs, rejected=rejected)
    return out["collection"].select(*ARTIST_COLUMNS)


def script_counter_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Scripted upsert adding each row's plays to the stored count; absent ids are inserted by their first row."""
    docs, rejected = S.counter_upsert(artist_target(spark, tables), artist_batch(spark, tables), "plays",
                                      F.col("plays"), insert_fields=["name"])
    docs = docs.withColumns({"_index": F.coalesce("_index", F.lit("music_2024")),
                             "_type": F.coalesce("_type", F.lit("artists"))})
    out = save_outputs(spark, new_folder(spark, "script_counter_upsert"), collection=docs, rejected=rejected)
    return out["collection"].select("_id", "_version", "plays", "name")


def script_tag_union_update(spark: SparkSession, tables: str) -> DataFrame:
    """Scripted update adding each row's tags to the stored tags as a sorted set."""
    docs, rejected = S.set_union_update(artist_target(spark, tables), artist_batch(spark, tables), "tags",
                                        F.col("tags"))
    out = save_outputs(spark, new_folder(spark, "script_tag_union_update"), collection=docs, rejected=rejected)
    return out["collection"].select("_id", "_version", "tags")


def script_params_binding(spark: SparkSession, tables: str) -> DataFrame:
    """Script parameters bound from fields and a constant, and a fixed JSON object that replaces them."""
    rows = W.distinct_rows(artist_batch(spark, tables))
    return rows.select("seq", S.bind_params("delta:plays, tag:media_type, boost:<-2>").alias("params"),
                       S.bind_params("", fixed_json='{"boost": 5}').alias("fixed_params"))


def save_with_row_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Index the artist batch with per-row id, target and version, which beat the mapped fields."""
    rows = W.distinct_rows(artist_batch(spark, tables)).select(
        "seq", "name", "url",
        F.coalesce("meta.id", "doc_id").alias("_eid"),
        F.coalesce("meta.index", F.lit("music_2024")).alias("_index"),
        F.coalesce("meta.version", "version").alias("version"))
    keyed = (rows.where(F.col("_eid").isNotNull()).groupBy("_index", F.col("_eid").alias("_id"))
             .agg(F.max_by(F.struct("name", "url", "version"), "seq").alias("r"))
             .select("_index", "_id", "r.name", "r.url", "r.version"))
    loose = rows.where(F.col("_eid").isNull()).select("_index", generated_id(F.col("seq")).alias("_id"),
                                                     "name", "url", "version")
    docs = keyed.unionByName(loose)
    folder = new_folder(spark, "save_with_row_metadata")
    store.by_partition(docs, ["_index"]).write.partitionBy("_index").parquet(folder)
    return spark.read.schema(docs.schema).parquet(folder).select("_index", "_id", "name", "url", "version")


def write_children_with_parent(spark: SparkSession, tables: str) -> DataFrame:
    """Index album rows as children of artists, with parent link and routing key."""
    target = read_collection(spark, tables, "music_2024", "albums")
    batch = read_table(spark, tables, "doc_writes").where(F.col("doc_type") == "albums")
    rows = W.distinct_rows(batch)
    ok = rows.where(F.col("parent_id").isNotNull() & F.col("doc_id").isNotNull()).select(
        "seq", "doc_id", "name", F.col("parent_id").alias("_parent"),
        F.coalesce("routing", "parent_id").alias("_routing"))
    fields = ["_parent", "_routing", "name"]
    reduced = W.reduce_by_id(ok, "doc_id", "seq", fields)
    docs = W._merge(target, reduced, fields, "full_outer", True, {"_index": F.lit("music_2024"),
                                                                  "_type": F.lit("albums")})
    rejected = rows.where(F.col("parent_id").isNull() | F.col("doc_id").isNull()).select(
        "seq", "doc_id", F.when(F.col("parent_id").isNull(), "no_parent").otherwise("no_id").alias("reason"))
    placed = docs.repartition(F.coalesce("_routing", "_parent", "_id")).sortWithinPartitions("_routing", "_id")
    out = save_outputs(spark, new_folder(spark, "write_children_with_parent"), collection=placed, rejected=rejected)
    return out["collection"].select("_id", "_parent", "_routing", "_version", "name")


def apply_batches_in_order(spark: SparkSession, tables: str, small_batch: bool = False, parts: int | None = None,
                           root: str | None = None) -> DataFrame:
    """Upsert batch by batch, every state kept; report the collection after each batch.

    The collection is stored in parts by id.  A batch rewrites the parts it touches; a state shares all others with the
    one before.  All batches are reduced per id once, up front.  A rerun over unchanged tables finds the states of an
    earlier, stopped run and goes on at the first missing one.  The driver loops over batch numbers, never over rows.
    """
    root = root or stable_folder(spark, "apply_batches_in_order", table_path(tables, "doc_writes"),
                                 table_path(tables, "collection_docs"), str(parts))
    target = artist_target(spark, tables)
    batch = artist_batch(spark, tables)
    numbers = sorted(r[0] for r in batch.select("batch_no").distinct().collect())
    if not numbers:
        return spark.createDataFrame([], "batch_no int, documents bigint, inserted bigint, updated bigint, rejected bigint")
    reduced = W.reduce_by_id(batch, "doc_id", "seq", W.ARTIST_FIELDS, by=["batch_no"])
    reduced_all = spark.read.parquet(sinks.write_once(spark, f"{root}/reduced", 0, reduced, partition_by=["batch_no"]))
    collection = PartedCollection(spark, f"{root}/collection", target.schema)
    done = set(collection.states())
    if 0 not in done:
        collection.create(target, parts)
    before = 0
    for b in numbers:
        if b not in done:
            one = reduced_all.where(F.col("batch_no") == str(b)).drop("batch_no")
            collection.apply(b, before, one, lambda docs, rows: W.upsert_reduced(
                docs, rows, W.ARTIST_FIELDS, meta=artist_meta(), small_batch=small_batch))
        before = b
    layouts = {b: {f for part, f in collection.layout(b).items() if part >= 0} for b in numbers}
    folder = F.regexp_extract("_metadata.file_path", r"files/([^/]+/[^/]+)/[^/]+$", 1)
    counts = {r[0]: r[1] for r in spark.read.schema(target.schema).parquet(*sorted(set().union(*layouts.values())))
              .groupBy(folder).count().collect()}  # one row per rewritten part
    sizes = spark.createDataFrame([(b, sum(counts.get("/".join(f.split("/")[-2:]), 0) for f in folders))
                                   for b, folders in layouts.items()], "batch_no int, documents bigint")
    rows = W.distinct_rows(batch)
    ids = rows.where(F.col("doc_id").isNotNull()).select("batch_no", "doc_id").distinct()
    firsts = ids.groupBy("doc_id").agg(F.min("batch_no").alias("_first"))
    stored = target.select(F.col("_id").alias("doc_id"), F.lit(True).alias("_stored"))
    flagged = ids.join(firsts, "doc_id").join(stored, "doc_id", "left")
    new_id = F.col("_stored").isNull() & (F.col("_first") == F.col("batch_no"))
    changes = flagged.groupBy("batch_no").agg(F.count_if(new_id).alias("inserted"), F.count_if(~new_id).alias("updated"))
    rejected = rows.groupBy("batch_no").agg(F.count_if(F.col("doc_id").isNull()).alias("rejected"))
    return (sizes.join(changes, "batch_no", "left").join(rejected, "batch_no", "left")
            .select("batch_no", F.coalesce("documents", F.lit(0)).alias("documents"), F.coalesce("inserted", F.lit(0)).alias("inserted"),
                    F.coalesce("updated", F.lit(0)).alias("updated"), F.coalesce("rejected", F.lit(0)).alias("rejected")))


def ttl_live_documents(spark: SparkSession, tables: str, as_of: str = "2024-03-31T00:00:00Z") -> DataFrame:
    """Index the artist batch with timestamp and lifetime, then list documents alive at ``as_of``."""
    rows = W.distinct_rows(artist_batch(spark, tables)).withColumn(
        "_timestamp", F.coalesce("event_time", "received_at"))
    ok = rows.where(D.valid_ttl("ttl"))
    rejected = rows.where(~D.valid_ttl("ttl")).select("seq", "ttl", F.lit("bad_ttl").alias("reason"))
    keyed = (ok.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max_by(F.struct("_timestamp", "ttl"), "seq").alias("r"))
             .select("_id", "r._timestamp", "r.ttl"))
    loose = ok.where(F.col("doc_id").isNull()).select(generated_id(F.col("seq")).alias("_id"), "_timestamp", "ttl")
    docs = keyed.unionByName(loose).withColumn("expires_at", D.add_micros("_timestamp", D.ttl_micros("ttl")))
    out = save_outputs(spark, new_folder(spark, "ttl_live_documents"), collection=docs, rejected=rejected)
    instant = F.lit(as_of).cast("timestamp")
    alive = out["collection"].where(F.col("expires_at").isNull() | (F.col("expires_at") > instant))
    return alive.select("_id", "_timestamp", "expires_at")


def fanout_to_sinks(spark: SparkSession, tables: str) -> DataFrame:
    """Send every row of the write batch to a keyed collection and to an append-only archive.

    The input is read once: the deduplicated batch is written to the archive,
    and the keyed collection is built from the archive's files.  Nothing is
    cached on executors, and a lost executor only repeats a task.
    """
    rows = W.distinct_rows(read_table(spark, tables, "doc_writes"))
    folder = new_folder(spark, "fanout_to_sinks")
    rows.write.parquet(f"{folder}/archive")
    archive = spark.read.schema(rows.schema).parquet(f"{folder}/archive")
    body = [c for c in archive.columns if c != "doc_id"]
    keyed = (archive.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max_by(F.struct(*body), "seq").alias("doc")).select("_id", "doc.*"))
    loose = archive.where(F.col("doc_id").isNull()).select(generated_id(F.col("seq")).alias("_id"), *body)
    keyed.unionByName(loose).write.parquet(f"{folder}/keyed")

    def count(name):
        return spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("documents")).select(
            F.lit(name).alias("sink"), "documents")

    return count("keyed").unionByName(count("archive"))


def reindex_by_query(spark: SparkSession, tables: str) -> DataFrame:
    """Copy music_2023/artists with at least 100 plays into music_2024/artists, replacing same ids."""
    from docshelf.functions import predicates as P

    source = read_collection(spark, tables, "music_2023", "artists").where(P.range_("plays", gte=100))
    target = artist_target(spark, tables)
    body = [c for c in target.columns if not c.startswith("_")]
    batch = source.select(F.col("_id").alias("doc_id"), F.lit(0).alias("seq"), *body)
    docs, _ = W.index_write(target, batch, body, meta=artist_meta())
    out = save_outputs(spark, new_folder(spark, "reindex_by_query"), collection=docs)
    return out["collection"].select("_id", "_version", "name", "plays", "description")


def save_mode_guard(spark: SparkSession, tables: str) -> DataFrame:
    """Save the artist batch under each save mode, each on a copy of the original target."""
    target = artist_target(spark, tables)
    batch = artist_batch(spark, tables)
    root = new_folder(spark, "save_mode_guard")

    def keyed_append(existing, rows):
        return W.index_write(existing, rows, W.ARTIST_FIELDS, meta=artist_meta())[0]

    empty = target.limit(0)
    batch_docs = keyed_append(empty, batch)
    reports = []
    for mode in ("append", "overwrite", "error", "ignore"):
        path = f"{root}/{mode}"
        store.write(spark, path, target)
        try:
            if mode == "append":
                outcome = store.save(spark, path, batch, mode, keyed_append=keyed_append)
            else:
                outcome = store.save(spark, path, batch_docs, mode)
        except store.SaveModeError:
            outcome = "failed"
        after = store.read(spark, path, target.schema)
        reports.append(after.agg(F.count(F.lit(1)).alias("documents"))
                       .select(F.lit(mode).alias("mode"), F.lit(outcome).alias("outcome"), "documents"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def clear_collection(spark: SparkSession, tables: str, index: str = "media", type_: str = "game") -> DataFrame:
    """Delete every document of ``index/type`` and report what each collection holds afterwards."""
    from docshelf.sources.collections import documents

    docs = documents(spark, tables)
    kept = docs.where(~((F.col("_index") == index) & (F.col("_type") == type_)))
    folder = new_folder(spark, "clear_collection")
    store.by_partition(kept, ["_index", "_type"]).write.partitionBy("_index", "_type").parquet(folder)
    after = spark.read.schema(docs.schema).parquet(folder)
    return after.groupBy("_index", "_type").agg(F.count(F.lit(1)).alias("documents"))


def declared_table_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Read artists through a declared schema, then overwrite the artists_copy collection with named rows."""
    docs = artist_target(spark, tables).select(
        F.col("_id").try_cast("bigint").alias("id"), "name", "links", F.lit(None).cast("string").alias("homepage"))
    path = stable_folder(spark, "collections", "artists_copy")
    store.save(spark, path, docs.where(F.col("name").isNotNull()), "overwrite")
    return store.read(spark, path, docs.schema)


def reindex_with_globs_and_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Copy media documents into media_v2 keeping included paths and writing name as title."""
    from docshelf.functions.globs import prune_globs

    source = read_collection(spark, tables, "media")
    kept = prune_globs(source, includes=["name", "tags", "links.*"], excludes=["links.picture"],
                       keep=["_type", "_id"]).withColumnRenamed("name", "title")
    out = save_outputs(spark, new_folder(spark, "reindex_with_globs_and_aliases"), media_v2=kept)
    return out["media_v2"].select("_type", "_id", "title", "tags", "links")


def write_field_globs(spark: SparkSession, tables: str) -> DataFrame:
    """Index the artist batch leaving excluded fields out of the body; id and version come from the full row."""
    from docshelf.functions.globs import prune_globs

    rows = W.distinct_rows(artist_batch(spark, tables).where(F.col("doc_id").isNotNull()))
    last = (rows.groupBy("doc_id").agg(F.max_by(F.struct(*rows.columns), "seq").alias("r")).select("r.*"))
    meta = last.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.struct("*").alias("_row"))
    excludes = ["seq", "batch_no", "received_at", "event_time", "doc_id", "doc_type", "parent_id", "routing",
                "version", "ttl", "meta", "links.picture"]
    body = prune_globs(meta.select("_id", "_version", "_row.*"), excludes=excludes, keep=["_id", "_version"])
    out = save_outputs(spark, new_folder(spark, "write_field_globs"), collection=body)
    return out["collection"].select("_id", "_version", "name", "url", "tags", "plays", "rating", "media_type", "links")


# --- reference SQL ------------------------------------------------------------
# Copies of a batch row are identical, so SELECT DISTINCT keeps one of each.

_BATCH = "(SELECT DISTINCT * FROM doc_writes WHERE doc_type = 'artists')"
_TARGET = "(SELECT * FROM collection_docs WHERE _index = 'music_2024' AND _type = 'artists')"
_LAST = """(SELECT doc_id, arg_max(struct_pack(name := name, url := url, tags := tags, plays := plays, rating := rating,
                                links := links), seq) AS n, count(DISTINCT seq) AS k
      FROM {batch} WHERE doc_id IS NOT NULL GROUP BY doc_id)"""


def _merged(how: str, description: str) -> str:
    cols = ", ".join(f"CASE WHEN r.doc_id IS NOT NULL THEN r.n.{c} ELSE t.{c} END AS {c}"
                     for c in ["name", "url", "tags", "plays", "rating", "links"])
    return f"""
SELECT coalesce(t._id, r.doc_id) AS _id, coalesce(t._version, 0) + coalesce(r.k, 0) AS _version, {cols},
       {description} AS description
FROM {_TARGET} t {how} JOIN {_LAST.format(batch=_BATCH)} r ON t._id = r.doc_id
"""


UPSERT_BATCH_INTO_COLLECTION_SQL = _merged("FULL OUTER", "t.description")
UPDATE_BATCH_EXISTING_ONLY_SQL = _merged("LEFT", "t.description")

UPSERT_THEN_SEARCH_SQL = f"""
SELECT genre, count(*) AS documents FROM (
  SELECT u.*, t.genre FROM ({UPSERT_BATCH_INTO_COLLECTION_SQL}) u LEFT JOIN {_TARGET} t ON t._id = u._id) d
WHERE plays >= 10 AND len(list_filter(regexp_extract_all(lower(name), '[\\p{{L}}\\p{{N}}]+'), lambda t: starts_with(t, 'ka'))) > 0
GROUP BY genre
"""

CREATE_BATCH_NEW_ONLY_SQL = f"""
WITH b AS {_BATCH},
firsts AS (SELECT doc_id, min(seq) AS seq FROM b WHERE doc_id IS NOT NULL GROUP BY doc_id)
SELECT b.seq, b.doc_id,
       CASE WHEN b.doc_id IS NULL OR (f.doc_id IS NOT NULL AND t._id IS NULL) THEN 'created' ELSE 'exists' END AS outcome
FROM b LEFT JOIN firsts f ON f.doc_id = b.doc_id AND f.seq = b.seq
       LEFT JOIN {_TARGET} t ON t._id = b.doc_id
"""

VERSIONED_BATCH_WRITE_SQL = f"""
WITH b AS (SELECT * FROM {_BATCH} WHERE doc_id IS NOT NULL AND version IS NOT NULL),
t AS {_TARGET},
w AS (SELECT b.*, max(version) OVER (PARTITION BY doc_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM b),
a AS (SELECT w.* FROM w LEFT JOIN t ON t._id = w.doc_id
      WHERE w.version > greatest(coalesce(t._version, 0), coalesce(w.prev, 0))),
win AS (SELECT doc_id, arg_max(struct_pack(name := name, url := url, tags := tags, plays := plays, rating := rating,
                                           links := links, v := version), seq) AS n FROM a GROUP BY doc_id)
SELECT coalesce(t._id, win.doc_id) AS _id,
       CASE WHEN win.doc_id IS NOT NULL THEN win.n.v ELSE t._version END AS _version,
       {", ".join(f"CASE WHEN win.doc_id IS NOT NULL THEN win.n.{c} ELSE t.{c} END AS {c}" for c in ["name", "url", "tags", "plays", "rating", "links"])},
       CASE WHEN win.doc_id IS NOT NULL THEN NULL ELSE t.description END AS description
FROM t FULL OUTER JOIN win ON t._id = win.doc_id
"""

SCRIPT_COUNTER_UPSERT_SQL = f"""
WITH b AS (SELECT * FROM {_BATCH} WHERE doc_id IS NOT NULL AND plays IS NOT NULL),
r AS (SELECT doc_id, sum(plays) AS s, count(*) AS k, arg_min(struct_pack(n := name), seq).n AS first_name FROM b GROUP BY doc_id),
t AS {_TARGET}
SELECT coalesce(t._id, r.doc_id) AS _id,
       CASE WHEN t._id IS NOT NULL THEN t._version + coalesce(r.k, 0) ELSE r.k END AS _version,
       CASE WHEN t._id IS NOT NULL AND r.doc_id IS NOT NULL THEN coalesce(t.plays, 0) + r.s
            WHEN t._id IS NOT NULL THEN t.plays ELSE r.s END AS plays,
       CASE WHEN t._id IS NOT NULL THEN t.name ELSE r.first_name END AS name
FROM t FULL OUTER JOIN r ON t._id = r.doc_id
"""

SCRIPT_TAG_UNION_UPDATE_SQL = f"""
WITH b AS (SELECT * FROM {_BATCH} WHERE doc_id IS NOT NULL),
t AS {_TARGET},
k AS (SELECT doc_id, count(*) AS k FROM b GROUP BY doc_id),
v AS (SELECT doc_id AS _id, unnest(tags) AS tag FROM b UNION ALL SELECT _id, unnest(tags) FROM t),
s AS (SELECT _id, list_sort(list_distinct(list(tag) FILTER (WHERE tag IS NOT NULL))) AS tags FROM v GROUP BY _id)
SELECT t._id, t._version + coalesce(k.k, 0) AS _version,
       CASE WHEN k.doc_id IS NOT NULL OR t.tags IS NOT NULL THEN coalesce(s.tags, []) ELSE NULL END AS tags
FROM t LEFT JOIN k ON k.doc_id = t._id LEFT JOIN s ON s._id = t._id
"""

WRITE_CHILDREN_WITH_PARENT_SQL = """
WITH b AS (SELECT DISTINCT * FROM doc_writes WHERE doc_type = 'albums' AND doc_id IS NOT NULL AND parent_id IS NOT NULL),
r AS (SELECT doc_id, arg_max(struct_pack(p := parent_id, r := coalesce(routing, parent_id), name := name), seq) AS n,
             count(*) AS k FROM b GROUP BY doc_id),
t AS (SELECT * FROM collection_docs WHERE _index = 'music_2024' AND _type = 'albums')
SELECT coalesce(t._id, r.doc_id) AS _id,
       CASE WHEN r.doc_id IS NOT NULL THEN r.n.p ELSE t._parent END AS _parent,
       CASE WHEN r.doc_id IS NOT NULL THEN r.n.r ELSE t._routing END AS _routing,
       coalesce(t._version, 0) + coalesce(r.k, 0) AS _version,
       CASE WHEN r.doc_id IS NOT NULL THEN r.n.name ELSE t.name END AS name
FROM t FULL OUTER JOIN r ON t._id = r.doc_id
"""

REINDEX_BY_QUERY_SQL = f"""
WITH s AS (SELECT * FROM collection_docs WHERE _index = 'music_2023' AND _type = 'artists' AND plays >= 100),
t AS {_TARGET}
SELECT coalesce(t._id, s._id) AS _id, CASE WHEN s._id IS NOT NULL THEN coalesce(t._version, 0) + 1 ELSE t._version END AS _version,
       CASE WHEN s._id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s._id IS NOT NULL THEN s.plays ELSE t.plays END AS plays,
       CASE WHEN s._id IS NOT NULL THEN s.description ELSE t.description END AS description
FROM t FULL OUTER JOIN s ON t._id = s._id
"""

CLEAR_COLLECTION_SQL = """
SELECT _index, _type, count(*) AS documents FROM collection_docs
WHERE NOT (_index = 'media' AND _type = 'game') GROUP BY _index, _type
"""

APPLY_BATCHES_IN_ORDER_SQL = f"""
WITH b AS (SELECT * FROM {_BATCH}),
firsts AS (SELECT doc_id, min(batch_no) AS first_batch FROM b WHERE doc_id IS NOT NULL GROUP BY doc_id),
t AS {_TARGET},
ids AS (SELECT DISTINCT batch_no, doc_id FROM b WHERE doc_id IS NOT NULL),
per AS (
  SELECT i.batch_no,
         count(*) FILTER (WHERE t._id IS NULL AND f.first_batch = i.batch_no) AS inserted,
         count(*) FILTER (WHERE NOT (t._id IS NULL AND f.first_batch = i.batch_no)) AS updated
  FROM ids i JOIN firsts f ON f.doc_id = i.doc_id LEFT JOIN t ON t._id = i.doc_id GROUP BY i.batch_no),
rej AS (SELECT batch_no, count(*) FILTER (WHERE doc_id IS NULL) AS rejected FROM b GROUP BY batch_no),
nb AS (SELECT DISTINCT batch_no FROM b)
SELECT nb.batch_no, (SELECT count(*) FROM t) + sum(coalesce(per.inserted, 0)) OVER (ORDER BY nb.batch_no) AS documents,
       coalesce(per.inserted, 0) AS inserted, coalesce(per.updated, 0) AS updated, coalesce(rej.rejected, 0) AS rejected
FROM nb LEFT JOIN per ON per.batch_no = nb.batch_no LEFT JOIN rej ON rej.batch_no = nb.batch_no
"""

FANOUT_TO_SINKS_SQL = """
SELECT 'keyed' AS sink, count(DISTINCT doc_id) + count(*) FILTER (WHERE doc_id IS NULL) AS documents
FROM (SELECT DISTINCT * FROM doc_writes)
UNION ALL SELECT 'archive', count(*) FROM (SELECT DISTINCT * FROM doc_writes)
"""

SAVE_MODE_GUARD_SQL = f"""
WITH b AS {_BATCH}, t AS {_TARGET},
batch_docs AS (SELECT count(DISTINCT doc_id) + count(*) FILTER (WHERE doc_id IS NULL) AS n FROM b),
appended AS (SELECT (SELECT count(*) FROM t)
                    + (SELECT count(DISTINCT doc_id) FROM b WHERE doc_id IS NOT NULL AND doc_id NOT IN (SELECT _id FROM t))
                    + (SELECT count(*) FROM b WHERE doc_id IS NULL) AS n)
SELECT 'append' AS mode, 'written' AS outcome, (SELECT n FROM appended) AS documents
UNION ALL SELECT 'overwrite', 'written', (SELECT n FROM batch_docs)
UNION ALL SELECT 'error', 'failed', (SELECT count(*) FROM t)
UNION ALL SELECT 'ignore', 'skipped', (SELECT count(*) FROM t)
"""

DECLARED_TABLE_OVERWRITE_SQL = f"""
SELECT TRY_CAST(_id AS BIGINT) AS id, name, links, CAST(NULL AS VARCHAR) AS homepage FROM {_TARGET} WHERE name IS NOT NULL
"""

REINDEX_WITH_GLOBS_AND_ALIASES_SQL = """
SELECT _type, _id, name AS title, tags, CASE WHEN links IS NOT NULL THEN struct_pack(url := links.url) END AS links
FROM collection_docs WHERE _index = 'media'
"""

WRITE_FIELD_GLOBS_SQL = """
SELECT doc_id AS _id, arg_max(struct_pack(v := version), seq).v AS _version, arg_max(struct_pack(n := name), seq).n AS name,
       arg_max(struct_pack(u := url), seq).u AS url, arg_max(struct_pack(t := tags), seq).t AS tags,
       arg_max(struct_pack(p := plays), seq).p AS plays, arg_max(struct_pack(r := rating), seq).r AS rating,
       arg_max(struct_pack(m := media_type), seq).m AS media_type,
       arg_max(struct_pack(l := CASE WHEN links IS NOT NULL THEN struct_pack(url := links.url) END), seq).l AS links
FROM doc_writes WHERE doc_type = 'artists' AND doc_id IS NOT NULL GROUP BY doc_id
"""

# Generated ids are 'auto-' and the first 32 hex digits of SHA-256 of the row key.
_GEN_SEQ = "'auto-' || substr(sha256(CAST(seq AS VARCHAR)), 1, 32)"

INDEX_BATCH_LAST_WINS_SQL = f"""
WITH b AS {_BATCH}, t AS {_TARGET}, r AS {_LAST.format(batch=_BATCH)}
SELECT coalesce(t._id, r.doc_id) AS _id, coalesce(t._version, 0) + coalesce(r.k, 0) AS _version,
       {", ".join(f"CASE WHEN r.doc_id IS NOT NULL THEN r.n.{c} ELSE t.{c} END AS {c}" for c in ["name", "url", "tags", "plays", "rating", "links"])},
       CASE WHEN r.doc_id IS NOT NULL THEN NULL ELSE t.description END AS description
FROM t FULL OUTER JOIN r ON t._id = r.doc_id
UNION ALL
SELECT {_GEN_SEQ}, 1, name, url, tags, plays, rating, links, NULL FROM b WHERE doc_id IS NULL
"""

SAVE_WITH_ROW_METADATA_SQL = f"""
WITH b AS (SELECT DISTINCT seq, name, url, coalesce(meta.id, doc_id) AS eid, coalesce(meta.index, 'music_2024') AS _index,
                           coalesce(meta.version, version) AS version
           FROM doc_writes WHERE doc_type = 'artists')
SELECT _index, eid AS _id, arg_max(struct_pack(n := name, u := url, v := version), seq).n AS name,
       arg_max(struct_pack(n := name, u := url, v := version), seq).u AS url,
       arg_max(struct_pack(n := name, u := url, v := version), seq).v AS version
FROM b WHERE eid IS NOT NULL GROUP BY _index, eid
UNION ALL
SELECT _index, {_GEN_SEQ}, name, url, version FROM b WHERE eid IS NULL
"""

TTL_LIVE_DOCUMENTS_SQL = f"""
WITH b AS (SELECT DISTINCT seq, doc_id, ttl, coalesce(event_time, received_at) AS ts FROM doc_writes
           WHERE doc_type = 'artists' AND (ttl IS NULL OR regexp_full_match(ttl, '\\d+(ms|s|m|h|d|w)'))),
w AS (SELECT doc_id AS _id, arg_max(struct_pack(ts := ts, ttl := ttl), seq) AS r FROM b WHERE doc_id IS NOT NULL GROUP BY doc_id
      UNION ALL SELECT {_GEN_SEQ}, struct_pack(ts := ts, ttl := ttl) FROM b WHERE doc_id IS NULL),
e AS (SELECT _id, r.ts AS _timestamp,
        CASE WHEN r.ttl IS NOT NULL THEN make_timestamp(epoch_us(r.ts) + CAST(regexp_extract(r.ttl, '^(\\d+)', 1) AS BIGINT) *
          CASE regexp_extract(r.ttl, '^\\d+(ms|s|m|h|d|w)$', 1) WHEN 'ms' THEN 1000 WHEN 's' THEN 1000000 WHEN 'm' THEN 60000000
               WHEN 'h' THEN 3600000000 WHEN 'd' THEN 86400000000 WHEN 'w' THEN 604800000000 END) END AS expires_at FROM w)
SELECT _id, _timestamp, expires_at FROM e WHERE expires_at IS NULL OR expires_at > TIMESTAMP '2024-03-31 00:00:00'
"""

SCRIPT_PARAMS_BINDING_SQL = f"""
SELECT seq, to_json(struct_pack(delta := plays, tag := media_type, boost := -2)) AS params, '{{"boost": 5}}' AS fixed_params
FROM {_BATCH}
"""


def collection_diff(spark: SparkSession, tables: str) -> DataFrame:
    """What the artist upsert changes: each document of music_2024/artists before or after, and how it changed."""
    before = artist_target(spark, tables)
    after = upsert_artists(spark, tables, "collection_diff")["collection"]
    return W.diff_collections(before, after, W.ARTIST_FIELDS + ["description", "_version"])


def hot_write_ids(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The ``n`` document ids with the most distinct write rows, with their share of all rows: skew ahead of a write.

    Counts are combined map-side per id, so the hot ids themselves do not
    land in one task; only the top ``n`` rows (a report) and the total row
    count (one number) reach the end.
    """
    from pyspark.sql import Window

    rows = W.distinct_rows(read_table(spark, tables, "doc_writes")).where(F.col("doc_id").isNotNull())
    per_id = rows.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("rows"))
    total = per_id.agg(F.sum("rows")).first()[0] or 0
    order = [F.col("rows").desc(), F.col("_id")]
    top = per_id.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    share = F.round(F.col("rows") / F.lit(total), 6) if total else F.lit(None).cast("double")
    return ranked.select("rank", "_id", "rows", share.alias("share"))

COLLECTION_DIFF_SQL = f"""
WITH b AS {_TARGET}, a AS ({UPSERT_BATCH_INTO_COLLECTION_SQL}),
j AS (SELECT coalesce(b._id, a._id) AS _id, b._id IS NOT NULL AS inb, a._id IS NOT NULL AS ina,
             list_filter([{", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in ["name", "url", "tags", "plays", "rating", "links", "description", "_version"])}],
                         lambda x: x IS NOT NULL) AS ch
      FROM b FULL OUTER JOIN a ON b._id = a._id)
SELECT _id, CASE WHEN NOT inb THEN 'added' WHEN NOT ina THEN 'removed' WHEN len(ch) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN inb AND ina THEN ch ELSE [] END AS changed_fields
FROM j
"""

HOT_WRITE_IDS_SQL = """
WITH r AS (SELECT DISTINCT seq, doc_id FROM doc_writes WHERE doc_id IS NOT NULL),
c AS (SELECT doc_id AS _id, count(*) AS rows FROM r GROUP BY doc_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, _id) AS INTEGER) AS rank, _id, rows,
       round(rows / (SELECT count(*) FROM r), 6) AS share
FROM c ORDER BY rows DESC, _id LIMIT 20
"""
