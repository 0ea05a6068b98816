"""Writes that wait for another document: failed rows are kept, tried again, and given up after some retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.session import list_children, new_folder, stream_folder
from docshelf.sources.tables import table_path
from docshelf.streaming import sinks
from docshelf.streaming.jobs import read_stream, run

LANDED = "seq bigint, doc_type string, doc_id string, parent_id string, name string, batch_no int"
LANDED_COLUMNS = ["seq", "doc_type", "doc_id", "parent_id", "name", "batch_no"]
TRIED = "seq bigint, doc_id string, parent_id string, name string, tries int, outcome string"


def try_rows(rows: DataFrame, parents: DataFrame, retries: int) -> DataFrame:
    """Try the writes ``rows`` once more: they succeed if their parent is stored, else wait or are given up."""
    known = parents.select(F.col("doc_id").alias("parent_id"), F.lit(True).alias("known"))
    tried = rows.join(known, "parent_id", "left").withColumn("tries", F.col("tries") + 1)
    outcome = F.when(F.col("known"), "written").when(F.col("tries") > retries, "dead_letter").otherwise("waiting")
    return tried.select("seq", "doc_id", "parent_id", "name", "tries", outcome.alias("outcome"))


def finished_rounds(spark: SparkSession, root: str, landed: dict[int, set[int]]) -> dict[int, str]:
    """Folders of the rounds that earlier runs have played and that what landed since doesn't change.

    ``landed`` has the delivery batches of each micro-batch.  Rounds lie in a folder per newest micro-batch they know of.
    """
    found: dict[int, str] = {}
    present = set().union(*landed.values())
    for name in list_children(spark, f"{root}/rounds"):
        known = int(name)
        changed = min((n for batch, numbers in landed.items() if batch > known for n in numbers), default=None)
        for folder in sinks.committed_folders(spark, f"{root}/rounds/{name}"):
            number = sinks.batch_number(folder)
            if changed is None or (number < changed and number in present):
                found[number] = folder
    return found


def stream_albums_await_artist(spark: SparkSession, tables: str, retries: int = 5, max_files_per_trigger: int | None = None,
                               root: str | None = None) -> DataFrame:
    """What became of every album of the write stream, when an album can only be written after its artist.

    The stream lands its rows by delivery batch.  Each batch is a round: its artists are stored, then its albums and those
    that wait are tried; what fails waits for the next round, and after ``retries`` it is a dead letter.  Rounds without new
    rows follow until nothing waits.  A round is written as a whole, so a stopped job goes on with the first one missing;
    when more rows have landed, it goes on with the first round they belong to.

    The ``albums`` collection (of each album the latest row that was written, however late it was) and the table
    ``dead_letters`` are written to the run's folder.
    """
    root = root or stream_folder(spark, "stream_albums_await_artist", table_path(tables, "doc_writes"))

    def land(batch: DataFrame, batch_id: int) -> None:
        sinks.write_once(spark, f"{root}/landed", batch_id, batch.select(*LANDED_COLUMNS), partition_by=["batch_no"])

    run(read_stream(spark, tables, "doc_writes", max_files_per_trigger), f"{root}/checkpoint", land)
    landed = {sinks.batch_number(f): {int(n.split("=")[1]) for n in list_children(spark, f) if n.startswith("batch_no=")}
              for f in sinks.committed_folders(spark, f"{root}/landed")}
    rows = sinks.read_committed(spark, f"{root}/landed", LANDED).dropDuplicates(["seq"])
    out = new_folder(spark, "stream_albums_await_artist")
    (rows.filter("doc_type = 'artists' AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("batch_no").alias("since"))
     .write.parquet(f"{out}/artists"))
    artists = spark.read.parquet(f"{out}/artists")
    albums = rows.filter("doc_type = 'albums'")
    fit = F.col("doc_id").isNotNull() & F.col("parent_id").isNotNull()

    folders = finished_rounds(spark, root, landed)
    coming, number = sorted(set().union(*landed.values())), 0
    waiting = spark.createDataFrame([], TRIED)
    while coming or not waiting.isEmpty():
        fresh = bool(coming)
        number = coming.pop(0) if fresh else number + 1
        if number not in folders:
            if fresh:
                new = albums.filter(fit & (F.col("batch_no") == number))
                waiting = waiting.unionByName(new.select("seq", "doc_id", "parent_id", "name", F.lit(0).alias("tries"),
                                                         F.lit("waiting").alias("outcome")))
            folders[number] = sinks.write_once(
                spark, f"{root}/rounds/{max(landed)}", number,
                try_rows(waiting, artists.filter(F.col("since") <= number), retries), partition_by=["outcome"])
        waiting = spark.read.schema(TRIED).parquet(folders[number]).filter("outcome = 'waiting'")

    tried = spark.createDataFrame([], TRIED)
    for known in {f.rsplit("/", 1)[0] for f in folders.values()}:
        tried = tried.unionByName(sinks.read_folders(
            spark, known, [f for n, f in folders.items() if n <= number and f.startswith(f"{known}/")], TRIED))
    written = tried.filter("outcome = 'written'")
    (written.groupBy(F.col("doc_id").alias("_id")).agg(F.max_by(F.struct("parent_id", "name", "seq"), "seq").alias("r"))
     .select("_id", F.col("r.parent_id").alias("_parent"), "r.name", "r.seq").write.parquet(f"{out}/albums"))
    dead = tried.filter("outcome = 'dead_letter'")
    dead.select("seq", "parent_id", "tries").write.parquet(f"{out}/dead_letters")
    rejected = albums.filter(~fit).select("seq", "doc_id", F.lit(0).alias("tries"), F.lit("rejected").alias("outcome"))
    return written.unionByName(dead).select("seq", "doc_id", "tries", "outcome").unionByName(rejected)


STREAM_ALBUMS_AWAIT_ARTIST_SQL = """
WITH rounds AS (SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS round FROM (SELECT DISTINCT batch_no FROM doc_writes)),
rows AS (SELECT DISTINCT seq, doc_type, doc_id, parent_id, round FROM doc_writes JOIN rounds USING (batch_no)),
artists AS (SELECT doc_id AS artist, min(round) AS since FROM rows WHERE doc_type = 'artists' AND doc_id IS NOT NULL GROUP BY doc_id),
albums AS (SELECT seq, doc_id, parent_id IS NOT NULL AND doc_id IS NOT NULL AS fit, CASE WHEN since IS NOT NULL THEN greatest(since - round, 0) + 1 END AS tries
           FROM rows LEFT JOIN artists ON parent_id = artist WHERE doc_type = 'albums')
SELECT seq, doc_id, CAST(CASE WHEN NOT fit THEN 0 ELSE least(coalesce(tries, 6), 6) END AS INTEGER) AS tries,
       CASE WHEN NOT fit THEN 'rejected' WHEN coalesce(tries, 7) <= 6 THEN 'written' ELSE 'dead_letter' END AS outcome
FROM albums
"""
