"""Search documents built from activity: user sessions, calls between services, traces; and a report in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshelf.functions.dates import utc_format
from docshelf.session import new_folder
from docshelf.sources import sql, store
from docshelf.sources.tables import read_table

#: The longest pause within a session, in microseconds.
PAUSE = 30 * 60 * 1_000_000


def load(spark: SparkSession, path: str, docs: DataFrame, key: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Index ``docs`` into the collections at ``path`` and return these; a document replaces the stored one with its key."""
    stored = store.read(spark, path, docs.schema)
    if stored is not None:
        docs = stored.join(docs.select(*key), key, "left_anti").unionByName(docs).select(*docs.columns)
    return store.write(spark, path, docs, partition_by).select(*docs.columns)


def sessions(events: DataFrame) -> DataFrame:
    """``user_id, started, ended, events, types`` of every session; a pause of over 30 minutes ends one.

    Events of a user within the same half hour are always in one session, so they are summed up first.  Only these sums,
    48 a day at most, are put in order, however many events a user has.
    """
    slots = events.groupBy("user_id", F.floor(F.unix_micros("ts") / PAUSE).alias("slot")).agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("events"),
        F.collect_set("event_type").alias("types"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    return (slots.withColumn("begins", F.when(pause <= PAUSE, 0).otherwise(1))
            .withColumn("session", F.sum("begins").over(in_order))
            .groupBy("user_id", "session").agg(
                F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("types"))
            .drop("session"))


def sessions_to_documents(spark: SparkSession, tables: str) -> DataFrame:
    """User sessions as documents of the daily collection of their start; events without user or time are rejected."""
    events = read_table(spark, tables, "events").distinct()
    reason = F.when(F.col("user_id").isNull(), "no_user").when(F.col("ts").isNull(), "no_time")
    folder = new_folder(spark, "sessions_to_documents")
    events.select("event_id", reason.alias("reason")).filter("reason IS NOT NULL").write.parquet(f"{folder}/rejected")
    found = sessions(events.filter("user_id IS NOT NULL AND ts IS NOT NULL"))
    docs = found.select(F.concat(F.lit("sessions-"), utc_format("started", "yyyy.MM.dd")).alias("_index"),
                        F.concat("user_id", F.lit("@"), F.unix_millis("started")).alias("_id"), *found.columns)
    return load(spark, f"{folder}/sessions", docs, ["_index", "_id"], ["_index"])


def distinct_spans(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Trace spans, each once however often it was delivered."""
    return read_table(spark, tables, "spans").select("trace_id", "span_id", "parent_id", *columns).dropDuplicates(["span_id"])


def service_dependencies(spark: SparkSession, tables: str) -> DataFrame:
    """Calls between services per day, as documents of daily collections; their key is the day and both services."""
    spans = distinct_spans(spark, tables, "started_at", "service", "failed").filter("service IS NOT NULL")
    callers = spans.select("trace_id", F.col("span_id").alias("parent_id"), F.col("service").alias("caller"))
    docs = (spans.filter("parent_id <> span_id").join(callers, ["trace_id", "parent_id"])
            .groupBy(F.concat(F.lit("dependencies-"), utc_format("started_at", "yyyy.MM.dd")).alias("_index"), "caller",
                     F.col("service").alias("callee"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failed")))
    return load(spark, f"{new_folder(spark, 'service_dependencies')}/dependencies", docs, ["_index", "caller", "callee"], ["_index"])


def levels(spark: SparkSession, linked: DataFrame, folder: str) -> DataFrame:
    """``trace_id, span_id, level`` of spans that have a level: 1 without ``parent``, else one more than the parent's.

    Every step doubles the distance that each span has looked up, so a chain of a million spans takes twenty steps.  Spans
    that lead back to themselves never reach a top; when a step brings no span to its top, only such spans are left.
    """
    state = linked.select("trace_id", "span_id", F.col("parent").alias("up"), F.col("parent").isNotNull().cast("bigint").alias("steps"))
    left, before, step = state.filter("up IS NOT NULL").count(), None, 0
    while left and left != before:
        above = state.select("trace_id", F.col("span_id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        moved = state.join(above, ["trace_id", "up"], "left").select(
            "trace_id", "span_id", F.col("next").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
        moved.write.parquet(f"{folder}/step={step}")
        state = spark.read.schema(moved.schema).parquet(f"{folder}/step={step}")
        left, before, step = state.filter("up IS NOT NULL").count(), left, step + 1
    return state.filter("up IS NULL").select("trace_id", "span_id", (F.col("steps") + 1).cast("int").alias("level"))


def trace_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """One document per trace: its size, depth, lost parents, duration, and the services where errors began."""
    folder = new_folder(spark, "trace_summaries")
    spans = distinct_spans(spark, tables, "started_at", "duration_us", "service", "failed")
    parents = spans.select("trace_id", F.col("span_id").alias("parent_id"), F.col("span_id").alias("parent"))
    linked = spans.join(parents, ["trace_id", "parent_id"], "left")
    linked.write.parquet(f"{folder}/linked")
    linked = spark.read.schema(linked.schema).parquet(f"{folder}/linked")
    passed_on = linked.filter("failed AND parent IS NOT NULL").select(
        "trace_id", F.col("parent").alias("span_id"), F.lit(True).alias("child_failed")).distinct()
    key = ["trace_id", "span_id"]
    end = F.unix_micros("started_at") + F.col("duration_us")
    docs = (linked.join(levels(spark, linked, f"{folder}/levels"), key, "left").join(passed_on, key, "left")
            .groupBy("trace_id").agg(
                F.count(F.lit(1)).alias("spans"), F.count_if(F.expr("parent_id IS NOT NULL AND parent IS NULL")).alias("lost"),
                F.max("level").alias("depth"), F.min("started_at").alias("began"),
                (F.max(end) - F.unix_micros(F.min("started_at"))).alias("duration_us"),
                F.array_sort(F.collect_set(F.expr("CASE WHEN failed AND child_failed IS NULL THEN service END"))).alias("culprits")))
    return load(spark, f"{folder}/traces", docs, ["trace_id"])


def sql_search_report(spark: SparkSession, tables: str) -> DataFrame:
    """Albums about the night with their artists, per genre: one SQL statement over two collections."""
    sql.register(spark, tables, {"albums": "music_2024/albums", "artists": "music_2024/artists"})
    return spark.sql("""
        SELECT artists.genre, count(*) AS albums, count(DISTINCT artists._id) AS artists, sum(coalesce(albums.plays, 0)) AS plays
        FROM albums JOIN artists ON albums._parent = artists._id
        WHERE word_match(albums.description, 'night')
        GROUP BY artists.genre""")


# --- the same results in SQL over the tables -------------------------------

SESSIONS_TO_DOCUMENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     b AS (SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM e
           WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
     s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT 'sessions-' || strftime(min(ts), '%Y.%m.%d') AS _index, user_id || '@' || epoch_us(min(ts)) // 1000 AS _id, user_id,
       min(ts) AS started, max(ts) AS ended, count(*) AS events,
       coalesce(list_sort(list(DISTINCT event_type) FILTER (event_type IS NOT NULL)), []) AS types
FROM s GROUP BY user_id, session
"""

SERVICE_DEPENDENCIES_SQL = """
WITH s AS (SELECT DISTINCT span_id, trace_id, parent_id, started_at, service, failed FROM spans)
SELECT 'dependencies-' || strftime(c.started_at AT TIME ZONE 'UTC', '%Y.%m.%d') AS _index, p.service AS caller,
       c.service AS callee, count(*) AS calls, count(*) FILTER (c.failed) AS failed
FROM s c JOIN s p ON c.trace_id = p.trace_id AND c.parent_id = p.span_id AND c.span_id <> p.span_id
WHERE c.service IS NOT NULL AND p.service IS NOT NULL GROUP BY ALL
"""

TRACE_SUMMARIES_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT span_id, trace_id, parent_id, started_at, duration_us, service, failed FROM spans),
     k AS (SELECT s.*, p.span_id AS parent FROM s LEFT JOIN s p ON s.trace_id = p.trace_id AND s.parent_id = p.span_id),
     l AS (SELECT trace_id, span_id, 1 AS level FROM k WHERE parent IS NULL
           UNION ALL SELECT k.trace_id, k.span_id, l.level + 1 FROM l JOIN k ON k.trace_id = l.trace_id AND k.parent = l.span_id)
SELECT k.trace_id, count(*) AS spans, count(*) FILTER (parent_id IS NOT NULL AND parent IS NULL) AS lost, max(level) AS depth,
       min(started_at) AS began, max(epoch_us(started_at) + duration_us) - epoch_us(min(started_at)) AS duration_us,
       coalesce(list_sort(list(DISTINCT service) FILTER (failed AND service IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM k c WHERE c.failed AND c.trace_id = k.trace_id AND c.parent = k.span_id))), []) AS culprits
FROM k LEFT JOIN l ON k.trace_id = l.trace_id AND k.span_id = l.span_id GROUP BY k.trace_id
"""

SQL_SEARCH_REPORT_SQL = r"""
SELECT r.genre, count(*) AS albums, count(DISTINCT r._id) AS artists, sum(coalesce(a.plays, 0))::BIGINT AS plays
FROM collection_docs a JOIN collection_docs r ON a._parent = r._id AND r._index = 'music_2024' AND r._type = 'artists'
WHERE a._index = 'music_2024' AND a._type = 'albums'
  AND list_contains(regexp_extract_all(lower(a.description), '[\p{L}\p{N}]+'), 'night')
GROUP BY r.genre
"""
