"""Read jobs: collections by name, pattern and alias, keyed pairs, metadata and field projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions.globs import alias_read, prune_globs
from docshelf.sources import collections as C
from docshelf.sources.tables import read_table


def scan_keyed_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """media/book as (id, document body)."""
    docs = C.read_collection(spark, tables, "media", "book")
    return C.keyed_pairs(docs, ["name", "description", "tags", "plays", "rating"])


def scan_missing_as_empty(spark: SparkSession, tables: str) -> DataFrame:
    """music_2022/artists, which does not exist, read with missing collections treated as empty."""
    return C.read_or_empty(spark, tables, "music_2022", "artists", ["_id", "name"], missing_as_empty=True)


def scan_with_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """All of music_2024 with each document's metadata as a map of index, type, id and version."""
    docs = C.read_collection(spark, tables, "music_2024").select("_id", "name", "_index", "_type", "_version")
    return C.with_metadata(docs).select("_id", "name", "_metadata")


def read_index_pattern(spark: SparkSession, tables: str) -> DataFrame:
    """Every collection matching music_*/artists as one table."""
    return C.read_resource(spark, tables, "music_*/artists").select("_index", "_id", "name", "plays")


def read_alias_once(spark: SparkSession, tables: str) -> DataFrame:
    """'music,music_2024/artists': an alias plus one of its members, each member read once."""
    return C.read_resource(spark, tables, "music,music_2024/artists").select("_index", "_id", "name")


def project_fields_ordered(spark: SparkSession, tables: str) -> DataFrame:
    """music_2024/artists with _id, rating, name, nickname, links.url in that order; nickname is unknown."""
    docs = C.read_collection(spark, tables, "music_2024", "artists")
    return C.project_paths(docs, ["_id", "rating", "name", "nickname", "links.url"])


def read_field_globs(spark: SparkSession, tables: str) -> DataFrame:
    """music_2024/albums pruned by include and exclude globs."""
    docs = C.read_collection(spark, tables, "music_2024", "albums")
    body = docs.select("_id", *[c for c in docs.columns if not c.startswith("_")])
    return prune_globs(body, includes=["name", "links.*", "tracks.title", "tracks.scores"],
                       excludes=["links.picture"], keep=["_id"])


def alias_fields(spark: SparkSession, tables: str) -> DataFrame:
    """music_2024/artists under aliases Title, Link (links.url) and Score, lower-cased as a declared table."""
    docs = C.read_collection(spark, tables, "music_2024", "artists")
    return alias_read(docs, {"Title": "name", "Link": "links.url", "Score": "rating"}, keep=["_id"])


def limit_per_shard(spark: SparkSession, tables: str, limit: int = 5) -> DataFrame:
    """music_2024/artists with a scroll limit per shard: the first ``limit`` ids of each shard.

    The shard of a document is its numeric id modulo the collection's shard
    count (from the catalog); a non-numeric id falls back to a hash.  Spark
    plans a partial per-shard limit before the shuffle, so each task sends at
    most ``limit`` rows per shard.
    """
    from pyspark.sql import Window as W

    docs = C.read_collection(spark, tables, "music_2024", "artists").select("_id", "name")
    found = (read_table(spark, tables, "collection_catalog").where(F.col("index_name") == "music_2024")
             .select("shards").first())
    if found is None:
        raise C.MissingCollectionError("collection music_2024 does not exist")
    shards = F.lit(found[0])
    numeric = F.col("_id").try_cast("decimal(38,0)")
    shard = F.coalesce(F.pmod(numeric, shards), F.pmod(F.xxhash64("_id"), shards)).cast("int")
    ranked = docs.withColumn("shard", shard).withColumn(
        "_n", F.row_number().over(W.partitionBy("shard").orderBy("_id")))
    return ranked.where(F.col("_n") <= limit).select("shard", "_id", "name")


def join_parent_child(spark: SparkSession, tables: str) -> DataFrame:
    """Each album of music_2024 joined to its parent artist."""
    albums = C.read_collection(spark, tables, "music_2024", "albums").select(
        F.col("_id").alias("album_id"), F.col("_parent").alias("artist_id"), F.col("name").alias("album_name"))
    artists = C.read_collection(spark, tables, "music_2024", "artists").select(
        F.col("_id").alias("artist_id"), F.col("name").alias("artist_name"))
    return albums.join(artists, "artist_id", "inner").select("album_id", "artist_id", "album_name", "artist_name")


def cogroup_parent_child(spark: SparkSession, tables: str) -> DataFrame:
    """Artists and albums co-grouped by artist id."""
    artists = (C.read_collection(spark, tables, "music_2024", "artists")
               .groupBy(F.col("_id").alias("artist_id")).agg(F.count(F.lit(1)).alias("artist_docs")))
    albums = (C.read_collection(spark, tables, "music_2024", "albums").where(F.col("_parent").isNotNull())
              .groupBy(F.col("_parent").alias("artist_id"))
              .agg(F.array_sort(F.collect_list("_id")).alias("album_ids")))
    j = artists.join(albums, "artist_id", "full_outer")
    return j.select("artist_id", F.coalesce("artist_docs", F.lit(0)).alias("artist_docs"),
                    F.coalesce("album_ids", F.array().cast("array<string>")).alias("album_ids"))


def group_to_nested(spark: SparkSession, tables: str) -> DataFrame:
    """The artist batch grouped by document id into one document holding all its write rows.

    Every row is kept, as a bag keeps repeats; null ids form one group.  The
    rows of one id become one document, so that document is as large as its
    group: partial lists are built map-side and concatenated per id.
    """
    from docshelf.session import new_folder

    batch = read_table(spark, tables, "doc_writes").where(F.col("doc_type") == "artists")
    grouped = batch.groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "name", "plays"))).alias("writes"))
    folder = new_folder(spark, "group_to_nested")
    grouped.write.parquet(folder)
    return spark.read.schema(grouped.schema).parquet(folder)


# --- reference SQL ------------------------------------------------------------

JOIN_PARENT_CHILD_SQL = """
SELECT a._id AS album_id, r._id AS artist_id, a.name AS album_name, r.name AS artist_name
FROM collection_docs a JOIN collection_docs r ON a._parent = r._id
WHERE a._index = 'music_2024' AND a._type = 'albums' AND r._index = 'music_2024' AND r._type = 'artists'
"""

COGROUP_PARENT_CHILD_SQL = """
WITH ar AS (SELECT _id AS artist_id, count(*) AS artist_docs FROM collection_docs
            WHERE _index = 'music_2024' AND _type = 'artists' GROUP BY _id),
al AS (SELECT _parent AS artist_id, list_sort(list(_id)) AS album_ids FROM collection_docs
       WHERE _index = 'music_2024' AND _type = 'albums' AND _parent IS NOT NULL GROUP BY _parent)
SELECT coalesce(ar.artist_id, al.artist_id) AS artist_id, coalesce(ar.artist_docs, 0) AS artist_docs,
       coalesce(al.album_ids, []) AS album_ids
FROM ar FULL OUTER JOIN al ON ar.artist_id = al.artist_id
"""

ALIAS_FIELDS_SQL = """
SELECT _id, name AS title, links.url AS link, rating AS score FROM collection_docs
WHERE _index = 'music_2024' AND _type = 'artists'
"""

READ_INDEX_PATTERN_SQL = """
SELECT _index, _id, name, plays FROM collection_docs
WHERE _type = 'artists' AND _index IN (SELECT index_name FROM collection_catalog WHERE regexp_matches(index_name, '^music_.*$'))
"""

READ_ALIAS_ONCE_SQL = """
SELECT _index, _id, name FROM collection_docs
WHERE _type = 'artists' AND _index IN (SELECT index_name FROM collection_catalog WHERE list_contains(aliases, 'music')
                                      UNION SELECT 'music_2024')
"""

LIMIT_PER_SHARD_SQL = """
WITH s AS (SELECT shards FROM collection_catalog WHERE index_name = 'music_2024'),
d AS (SELECT CAST(CAST(_id AS DECIMAL(38,0)) % (SELECT shards FROM s) AS INTEGER) AS shard, _id, name
      FROM collection_docs WHERE _index = 'music_2024' AND _type = 'artists')
SELECT shard, _id, name FROM (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY _id) AS n FROM d) WHERE n <= 5
"""

SCAN_KEYED_PAIRS_SQL = """
SELECT _id, struct_pack(name := name, description := description, tags := tags, plays := plays, rating := rating) AS doc
FROM collection_docs WHERE _index = 'media' AND _type = 'book'
"""

PROJECT_FIELDS_ORDERED_SQL = """
SELECT _id, rating, name, CASE WHEN links IS NOT NULL THEN struct_pack(url := links.url) END AS links
FROM collection_docs WHERE _index = 'music_2024' AND _type = 'artists'
"""

SCAN_WITH_METADATA_SQL = """
SELECT _id, name, MAP {'_index': _index, '_type': _type, '_id': _id, '_version': CAST(_version AS VARCHAR)} AS _metadata
FROM collection_docs WHERE _index = 'music_2024'
"""

READ_FIELD_GLOBS_SQL = """
SELECT _id, name, CASE WHEN links IS NOT NULL THEN struct_pack(url := links.url) END AS links,
       list_transform(tracks, lambda t: CASE WHEN t IS NOT NULL THEN struct_pack(title := t.title, scores := t.scores) END) AS tracks
FROM collection_docs WHERE _index = 'music_2024' AND _type = 'albums'
"""

GROUP_TO_NESTED_SQL = """
SELECT doc_id AS _id, list_sort(list(struct_pack(seq := seq, name := name, plays := plays))) AS writes
FROM doc_writes WHERE doc_type = 'artists' GROUP BY doc_id
"""

SCAN_MISSING_AS_EMPTY_SQL = "SELECT _id, name FROM collection_docs WHERE _index = 'music_2022' AND _type = 'artists'"


def group_to_nested_by_range(spark: SparkSession, tables: str, seq_span: int = 1024) -> DataFrame:
    """The artist batch as nested documents per document id and ``seq`` range.

    Like ``group_to_nested`` but a document holds the rows of one id whose
    ``seq`` falls in one range of ``seq_span`` values (``part`` numbers the
    range), so no document, and no task building it, grows with a hot id.
    Every row is kept, repeats included; null ids form their own groups.
    """
    from docshelf.session import new_folder

    batch = read_table(spark, tables, "doc_writes").where(F.col("doc_type") == "artists")
    grouped = batch.groupBy(F.col("doc_id").alias("_id"), F.floor(F.col("seq") / seq_span).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "name", "plays"))).alias("writes"))
    folder = new_folder(spark, "group_to_nested_by_range")
    grouped.write.parquet(folder)
    return spark.read.schema(grouped.schema).parquet(folder)


GROUP_TO_NESTED_BY_RANGE_SQL = """
SELECT doc_id AS _id, CAST(floor(seq / 1024) AS BIGINT) AS part,
       list_sort(list(struct_pack(seq := seq, name := name, plays := plays))) AS writes
FROM doc_writes WHERE doc_type = 'artists' GROUP BY doc_id, floor(seq / 1024)
"""


def alias_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Per alias of the catalog: member collections and the documents a read through the alias returns.

    Members come from the catalog; document counts are aggregated per index
    first, so the join to the (small) alias list moves one row per index.
    """
    catalog = read_table(spark, tables, "collection_catalog")
    members = catalog.select(F.explode("aliases").alias("alias"), "index_name").distinct()
    per_index = C.documents(spark, tables).groupBy(F.col("_index").alias("index_name")).agg(
        F.count(F.lit(1)).alias("documents"))
    j = members.join(per_index, "index_name", "left")
    return j.groupBy("alias").agg(F.array_sort(F.collect_set("index_name")).alias("members"),
                                  F.coalesce(F.sum("documents"), F.lit(0)).cast("bigint").alias("documents"))


ALIAS_SIZES_SQL = """
WITH m AS (SELECT DISTINCT unnest(aliases) AS alias, index_name FROM collection_catalog),
d AS (SELECT _index AS index_name, count(*) AS documents FROM collection_docs GROUP BY _index)
SELECT alias, list_sort(list(DISTINCT m.index_name)) AS members, CAST(coalesce(sum(d.documents), 0) AS BIGINT) AS documents
FROM m LEFT JOIN d USING (index_name) GROUP BY alias
"""
