"""Documents built from other tables: artist profiles and metrics, orders, and collections restored from search dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions import json as J
from docshelf.functions.dates import utc_format
from docshelf.operators import documents as O
from docshelf.operators.bulk import hits_to_rows
from docshelf.operators.writes import distinct_rows
from docshelf.plans.writes import artist_batch, artist_target, save_outputs
from docshelf.session import new_folder
from docshelf.sources import store
from docshelf.sources.collections import read_collection
from docshelf.sources.tables import read_table


def artist_profiles_from_albums(spark: SparkSession, tables: str) -> DataFrame:
    """Stored artists with the number of their albums and tracks, their first release and their mean score."""
    artists = artist_target(spark, tables)
    albums = read_collection(spark, tables, "music_2024", "albums")
    tracks = F.coalesce("tracks", F.array())
    scores = F.filter(F.flatten(F.transform(tracks, lambda t: F.coalesce(t["scores"], F.array().cast("array<bigint>")))),
                      lambda s: s.isNotNull())
    summary = (albums.select("_parent", "released", F.size(tracks).alias("n_tracks"), scores.alias("scores"))
               .groupBy(F.col("_parent").alias("of_artist")).agg(
                   F.count(F.lit(1)).alias("albums"), F.sum("n_tracks").alias("n_tracks"), F.min("released").alias("first_release"),
                   (F.sum(F.aggregate("scores", F.lit(0).cast("bigint"), lambda a, s: a + s))
                    / F.nullif(F.sum(F.size("scores")), F.lit(0))).alias("mean_score")))
    profile = F.struct(F.coalesce("albums", F.lit(0)).alias("albums"), F.coalesce("n_tracks", F.lit(0)).alias("tracks"),
                       "first_release", "mean_score")
    docs = artists.join(summary, artists["_id"] == summary["of_artist"], "left").select(
        *[artists[c] for c in artists.columns], profile.alias("profile"))
    orphans = albums.join(artists.select(F.col("_id").alias("_parent")), "_parent", "left_anti").select("_id", "_parent")
    out = save_outputs(spark, new_folder(spark, "artist_profiles_from_albums"), collection=docs, orphans=orphans)
    return out["collection"].select("_id", "name", "profile.*")


def daily_artist_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """One metrics document per artist and day; its id is made of both, so a repeated load replaces it."""
    rows = distinct_rows(artist_batch(spark, tables).where(F.col("doc_id").isNotNull()))
    day = utc_format(F.coalesce("event_time", "received_at"), "yyyy-MM-dd").cast("date")
    docs = rows.groupBy(F.col("doc_id").alias("artist"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("updates"), F.sum(F.coalesce("plays", F.lit(0))).alias("plays"),
        F.max_by("name", F.when(F.col("name").isNotNull(), F.col("seq"))).alias("name"))
    docs = docs.select(F.concat("artist", F.lit("@"), F.date_format("day", "yyyy-MM-dd")).alias("_id"), *docs.columns)
    return save_outputs(spark, new_folder(spark, "daily_artist_metrics"), collection=docs)["collection"]


def orders_to_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Orders as nested documents of sales/orders, each with its customer and all its lines."""
    orders, customers = read_table(spark, tables, "orders"), read_table(spark, tables, "customer")
    parts = read_table(spark, tables, "part").select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("part"))
    lines = (read_table(spark, tables, "lineitem").join(parts, "l_partkey", "left").groupBy("l_orderkey")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("l_linenumber").cast("int").alias("number"), "part", F.col("l_quantity").alias("quantity"))))
                 .alias("lines")))
    customer = customers.select(F.col("c_custkey").alias("o_custkey"), F.struct(
        F.col("c_name").alias("name"), F.col("c_mktsegment").alias("segment")).alias("customer"))
    docs = (orders.join(customer, "o_custkey", "left").join(lines, F.col("o_orderkey") == F.col("l_orderkey"), "left")
            .select(F.col("o_orderkey").cast("string").alias("_id"), F.col("o_orderstatus").alias("status"),
                    F.col("o_totalprice").alias("total"), "customer",
                    F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)).alias("lines")))
    return save_outputs(spark, new_folder(spark, "orders_to_documents/sales"), orders=docs)["orders"]


def restore_from_search_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Collections rebuilt from dumped search pages: per id the newest copy that has a body, typed."""
    pages = read_table(spark, tables, "search_pages")
    hits = hits_to_rows(pages).where(F.col("kind") != "none").join(pages.select("page_id", "fetched_at"), "page_id")
    newest = hits.groupBy("_index", "_type", "_id").agg(
        F.max_by(F.struct("kind", "doc"), F.struct("fetched_at", "page_id", "position")).alias("r"))
    body = J.parse("r.doc")

    def field(*keys: str):
        single = J.get("v", *keys)
        listed = F.get(J.as_array(J.get("v", ".".join(keys))), F.lit(0))
        return F.when(F.col("r.kind") == "source", single).otherwise(F.coalesce(listed, F.get(J.as_array(single), F.lit(0))))

    typed = newest.withColumn("v", body).withColumns({"n": field("name"), "p": field("plays"), "u": field("links", "url")})
    digits = F.when(J.kind("p") == "string", F.try_variant_get("p", "$", "string"))
    plays = F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint")).when(
        J.kind("p") == "number", O.coerce_long(F.col("p"))[0])
    docs = typed.select("_index", "_type", "_id", F.try_variant_get("n", "$", "string").alias("name"), plays.alias("plays"),
                        F.try_variant_get("u", "$", "string").alias("url"))
    parsed = pages.withColumn("v", J.parse("body"))
    scrolls = parsed.groupBy("scroll_id").agg(
        F.max(F.try_variant_get("v", "$.hits.total", "bigint")).alias("announced"),
        F.sum(F.size(F.coalesce(F.try_variant_get("v", "$.hits.hits", "array<variant>"), F.array().cast("array<variant>"))))
        .alias("received")).where("received < announced")
    folder = new_folder(spark, "restore_from_search_dump")
    keys = ["_index", "_type"]
    store.by_partition(docs, keys).write.partitionBy(*keys).parquet(f"{folder}/collections")
    scrolls.write.parquet(f"{folder}/incomplete")
    return spark.read.schema(docs.schema).parquet(f"{folder}/collections").select(*docs.columns)


# --- reference SQL ------------------------------------------------------------

ARTIST_PROFILES_FROM_ALBUMS_SQL = """
WITH a AS (SELECT _id, _parent, released, coalesce(tracks, []) AS tracks FROM collection_docs
           WHERE _index = 'music_2024' AND _type = 'albums'),
s AS (SELECT _parent, avg(score) AS mean_score FROM (SELECT _parent, unnest(t.scores) AS score FROM
      (SELECT _parent, unnest(tracks) AS t FROM a)) GROUP BY _parent),
p AS (SELECT _parent, count(*) AS albums, CAST(sum(len(tracks)) AS BIGINT) AS tracks, min(released) AS first_release
      FROM a GROUP BY _parent)
SELECT d._id, d.name, coalesce(albums, 0) AS albums, coalesce(p.tracks, 0) AS tracks, first_release, mean_score
FROM collection_docs d LEFT JOIN p ON p._parent = d._id LEFT JOIN s ON s._parent = d._id
WHERE d._index = 'music_2024' AND d._type = 'artists'
"""

DAILY_ARTIST_METRICS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) *, CAST(coalesce(event_time, received_at) AS DATE) AS day FROM doc_writes
           WHERE doc_type = 'artists' AND doc_id IS NOT NULL)
SELECT doc_id || '@' || strftime(day, '%Y-%m-%d') AS _id, doc_id AS artist, day, count(*) AS updates,
       CAST(sum(coalesce(plays, 0)) AS BIGINT) AS plays, arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name
FROM r GROUP BY doc_id, day
"""

ORDERS_TO_DOCUMENTS_SQL = """
WITH l AS (SELECT l_orderkey, list(struct_pack(number := l_linenumber, part := p_name, quantity := l_quantity)
                    ORDER BY l_linenumber NULLS FIRST, p_name NULLS FIRST, l_quantity NULLS FIRST) AS lines
           FROM lineitem LEFT JOIN part ON p_partkey = l_partkey GROUP BY l_orderkey)
SELECT CAST(o_orderkey AS VARCHAR) AS _id, o_orderstatus AS status, o_totalprice AS total,
       CASE WHEN c_custkey IS NOT NULL THEN struct_pack(name := c_name, segment := c_mktsegment) END AS customer,
       coalesce(lines, []) AS lines
FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN l ON l_orderkey = o_orderkey
"""

RESTORE_FROM_SEARCH_DUMP_SQL = """
WITH h AS (SELECT page_id, fetched_at, unnest(from_json(json_extract(body, '$.hits.hits'), '["JSON"]')) AS hit,
                  generate_subscripts(from_json(json_extract(body, '$.hits.hits'), '["JSON"]'), 1) AS position FROM search_pages),
b AS (SELECT hit->>'$._index' AS _index, hit->>'$._type' AS _type, hit->>'$._id' AS _id, fetched_at, page_id, position,
             CASE WHEN json_type(hit, '$._source') = 'OBJECT' THEN hit->'$._source.name' ELSE hit->'$.fields.name[0]' END AS n,
             CASE WHEN json_type(hit, '$._source') = 'OBJECT' THEN hit->'$._source.plays' ELSE hit->'$.fields.plays[0]' END AS p,
             CASE WHEN json_type(hit, '$._source') = 'OBJECT' THEN hit->'$._source.links.url'
                  ELSE hit->'$.fields."links.url"[0]' END AS u
      FROM h WHERE json_type(hit, '$._source') = 'OBJECT' OR json_type(hit, '$.fields') = 'OBJECT'),
w AS (SELECT *, row_number() OVER (PARTITION BY _index, _type, _id ORDER BY fetched_at DESC, page_id DESC, position DESC) AS k FROM b)
SELECT _index, _type, _id, n->>'$' AS name,
       CASE WHEN regexp_full_match(p->>'$', '[0-9]+') THEN TRY_CAST(p->>'$' AS BIGINT) END AS plays, u->>'$' AS url
FROM w WHERE k = 1
"""
