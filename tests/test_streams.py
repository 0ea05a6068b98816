"""Streams stopped and restarted give the batch result: nothing lost, nothing doubled."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from tests.compare import norm


def split_table(src: str, dst_dir: str, key: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files ordered by ``key``; return their paths (not yet visible)."""
    table = pq.read_table(src).sort_by(key)
    n = table.num_rows
    paths = []
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst_dir, f".pending-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def publish(path: str) -> None:
    os.rename(path, path.replace(".pending-", "part-"))


@pytest.fixture()
def stream_tables(data_dir):
    src = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="docshelf-stream-")
    os.symlink(os.path.join(src, "collection_docs.parquet"), os.path.join(work, "collection_docs.parquet"))
    return src, work


def test_write_once_leaves_interrupted_attempts(spark):
    from docshelf.streaming import sinks

    root = tempfile.mkdtemp(prefix="docshelf-sink-")
    half = os.path.join(root, "batch=000000000001")
    os.makedirs(half)
    open(os.path.join(half, "part-0.parquet"), "w").close()
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    written = sinks.write_once(spark, root, 1, df)
    assert written != half and os.path.exists(os.path.join(half, "part-0.parquet"))
    assert sinks.committed_folder(spark, root, 1) == written
    assert sinks.write_once(spark, root, 1, df) == written
    assert sinks.read_committed(spark, root, "k int, v string").count() == 1


def test_store_skips_failed_versions(spark):
    from docshelf.sources import store

    root = tempfile.mkdtemp(prefix="docshelf-store-")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    store.write(spark, root, df)
    os.makedirs(os.path.join(root, "v=000002"))
    store.write(spark, root, df.union(df))
    assert store.current(spark, root).endswith("v=000003")
    assert store.read(spark, root).count() == 2
    with pytest.raises(store.SaveModeError):
        store.save(spark, root, df, "error")
    assert store.save(spark, root, df, "ignore") == "skipped"
    store.save(spark, root, df, "overwrite")
    assert store.read(spark, root).count() == 1
