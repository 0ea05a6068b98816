"""Session construction and the shared work folder.

Jobs that must persist intermediate collections (new collection versions,
stream checkpoints, side tables) write below a work root.  The root is the
cluster's shared ``spark.checkpoint.dir``; only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "docshelf", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session configured for document jobs (UTC, AQE, skew joins, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Stream deduplication state can grow large; keep it in RocksDB, off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Partition values such as "007" or "2024.03" must stay text.
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, below the session's checkpoint directory.

    The setting is read from the session.  A local session without one gets a
    temporary folder, which is also registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current.rstrip("/").rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="docshelf-")
        sc.setCheckpointDir(base)
    return base.rstrip("/") + "/docshelf"


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never used folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder that is the same on every run of ``job`` over the same input files.

    Used for stream checkpoints and resumable batch loops, where a rerun must
    find what an earlier, interrupted run left behind.  An input that is a path
    counts with its files' names, sizes and times, so changed data starts anew.
    """
    states = [part for path in inputs for part in (path, *_files(spark, path))]
    digest = hashlib.sha256("\x00".join(states).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{job}/{digest}"


def stream_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder that is the same on every run of the stream ``job`` over the same input paths.

    Files that arrive in an input folder don't change it: the stream's checkpoint tells which are new.  An input that is a
    single file can only be replaced, so it counts with its size and time.
    """
    states = [part for path in inputs for part in (path, *([] if is_directory(spark, path) else _files(spark, path)))]
    return f"{work_root(spark)}/{job}/{hashlib.sha256(chr(0).join(states).encode()).hexdigest()[:16]}"


def _files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of every file at or below ``path`` (none if nothing is there)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    if fs.getFileStatus(p).isFile():
        found = [fs.getFileStatus(p)]
    else:
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            found.append(files.next())
    return sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in found)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file, such as a layout or a marker."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is there whole or not at all; an existing one stays and is an error."""
    fs, p = _fs(spark, path)
    draft = f"{path}.draft-{uuid.uuid4().hex}"
    stream = fs.create(_fs(spark, draft)[1], False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(p) or not fs.rename(_fs(spark, draft)[1], p):
        raise FileExistsError(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the entries of a folder that match a glob, sorted."""
    fs, p = _fs(spark, pattern)
    return sorted(f"{pattern.rsplit('/', 1)[0]}/{s.getPath().getName()}" for s in fs.globStatus(p) or [])


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source can watch: a folder as is, a single file as a glob naming it."""
    return path if is_directory(spark, path) else path + "*"
