"""Streams that keep versions, totals and waiting rows: any cut, order or stop gives the same result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from docshelf.sources.tables import SCHEMAS
from docshelf.streaming import retries, sinks
from tests.compare import duck, duck_rows, spark_rows


@pytest.fixture()
def arriving(spark, data_dir, tmp_path):
    """Tables whose doc_writes arrive in three files, by a function that publishes the next one."""
    source = os.path.join(data_dir, "sf0.001")
    os.symlink(os.path.join(source, "collection_docs.parquet"), tmp_path / "collection_docs.parquet")
    rows = spark.read.parquet(f"{source}/doc_writes.parquet").withColumn("file", F.pmod(F.xxhash64("seq"), F.lit(3)))

    def publish(number: int) -> None:
        rows.filter(F.col("file") == number).drop("file").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "doc_writes.parquet"))

    return source, str(tmp_path), publish


def writes(spark, folder, rows):
    """Write rows (seq, batch_no, doc_type, doc_id, parent_id) as a doc_writes file."""
    some = spark.createDataFrame(rows, "seq bigint, batch_no int, doc_type string, doc_id string, parent_id string")
    missing = [c for c in spark.createDataFrame([], SCHEMAS["doc_writes"]).schema if c.name not in some.columns]
    some.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}).select(
        *spark.createDataFrame([], SCHEMAS["doc_writes"]).columns).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "doc_writes.parquet"))


def outcomes(spark, folder, root):
    rows = retries.stream_albums_await_artist(spark, folder, root=root).collect()
    return {r.seq: (r.tries, r.outcome) for r in rows}


def test_albums_are_tried_again(spark, tmp_path):
    folder, root = str(tmp_path), str(tmp_path / "job")
    writes(spark, folder, [(1, 1, "albums", "a", "late"), (2, 1, "albums", "b", "never"), (3, 1, "albums", "c", None),
                           (4, 1, "artists", "here", None), (5, 1, "albums", "d", "here"), (6, 2, "albums", "a", "here"),
                           (6, 2, "albums", "a", "here"), (7, 3, "artists", "late", None), (8, 9, "albums", None, "here")])
    want = {1: (3, "written"), 2: (6, "dead_letter"), 3: (0, "rejected"), 5: (1, "written"), 6: (1, "written"),
            8: (0, "rejected")}
    assert outcomes(spark, folder, root) == want
    runs = os.path.join(spark.sparkContext.getConf().get("spark.checkpoint.dir"), "docshelf/stream_albums_await_artist")
    newest = max((os.path.join(runs, d) for d in os.listdir(runs) if d.startswith("run-")), key=os.path.getmtime)
    albums = {r._id: r.seq for r in spark.read.parquet(f"{newest}/albums").collect()}
    assert albums == {"a": 6, "d": 5}  # the retried row 1 is older than row 6
    assert [tuple(r) for r in spark.read.parquet(f"{newest}/dead_letters").collect()] == [(2, "never", 6)]
    writes(spark, folder, [(9, 9, "artists", "never", None), (10, 10, "albums", "e", "late")])
    assert outcomes(spark, folder, root) == want | {2: (4, "written"), 10: (1, "written")}


def test_albums_after_a_stop_and_new_files(spark, arriving, tmp_path, monkeypatch):
    source, tables, publish = arriving
    want, root, write_once = duck_rows(duck(source), retries.STREAM_ALBUMS_AWAIT_ARTIST_SQL), str(tmp_path / "job"), sinks.write_once
    publish(1)
    publish(0)

    def dies(session, folder, number, *args, **options):
        if "/rounds/" in folder and number == 5:
            raise RuntimeError("the job dies in a round")
        return write_once(session, folder, number, *args, **options)

    monkeypatch.setattr(sinks, "write_once", dies)
    with pytest.raises(RuntimeError, match="dies in a round"):
        retries.stream_albums_await_artist(spark, tables, root=root)
    monkeypatch.setattr(sinks, "write_once", write_once)
    retries.stream_albums_await_artist(spark, tables, root=root).count()
    publish(2)
    assert spark_rows(retries.stream_albums_await_artist(spark, tables, root=root)) == want
