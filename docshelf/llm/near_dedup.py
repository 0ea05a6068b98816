"""Near duplicates by SimHash, compared in bit-sliced form.

Fingerprints within ``radius`` bits of each other are linked; linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.components import components
from docshelf.llm.storage import by_row, id_and_text, read_documents, stored

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: A bucket with more fingerprints is dealt out in pieces of about this size, which meet in pairs.
BUCKET_ROWS = 8192
#: Fingerprints that one step of the comparison takes at once.
STEP_ROWS = 65536


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if more than half of the shingles' XXH64 values have it."""
    w = (text or "").encode("utf-8", "replace").lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    count, total = np.zeros(64, dtype=np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=np.uint64)
    for i in range(0, len(hashes), STEP_ROWS):
        some = hashes[i:i + STEP_ROWS]
        bits = np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(axis=0, dtype=np.uint32)
        total += len(some)
    return int(np.packbits(2 * count > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) for ``docs(doc_id, text)``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(of_batches, f"doc_id {kind}, fingerprint long")


def within_radius(prints: np.ndarray, first: np.ndarray, last: np.ndarray, radius: int) -> Iterator[tuple]:
    """Yield index arrays (i, j), i < j < last[i], of the fingerprints at most ``radius`` bits apart.

    ``last`` ends the bucket that a row is in.  Bit planes hold one bit of 64 fingerprints per word.  Each row meets
    each word of its bucket once: the difference bits of a plane are added to 64 distances at a time by carry-save
    counters, and a word is abandoned as soon as all its distances exceed the radius.
    """
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, dtype=np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8").astype(np.uint64)
    levels = (radius + 1).bit_length()
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    row, word = first, first // 64
    while len(row):
        rows, words, mine = row, word, prints[row]
        counter = [np.zeros(len(rows), dtype=np.uint64) for _ in range(levels)]
        over = np.zeros(len(rows), dtype=np.uint64)
        for b in range(64):
            carry = planes[b][words] ^ (np.uint64(0) - ((mine >> np.uint64(b)) & np.uint64(1)))
            for k in range(levels):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over |= carry
            if b % 8 == 7:
                over |= _exceeds(counter, radius)
                open_ = over != full
                if not open_.all():
                    rows, words, mine, over = rows[open_], words[open_], mine[open_], over[open_]
                    counter = [c[open_] for c in counter]
                if not len(rows):
                    break
        if len(rows):
            lanes = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            at, lane = np.nonzero(lanes)
            i, j = rows[at], words[at] * 64 + lane
            found = (j > i) & (j < last[i])
            yield i[found], j[found]
        word = word + 1
        more = word * 64 < last[row]
        row, word = row[more], word[more]


def _exceeds(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter is above ``radius``, compared from the highest bit down."""
    above, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal = equal & counter[k]
        else:
            above, equal = above | (equal & counter[k]), equal & ~counter[k]
    return above


def spanning_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (i, root) that connect all rows of one bucket within ``radius`` of each other: at most one per row."""
    n = len(keys)
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, n)
    last = ends[np.searchsorted(ends, np.arange(n), side="right")]
    root = np.arange(n)
    for start in range(0, n, STEP_ROWS):
        first = np.arange(start, min(n, start + STEP_ROWS))
        for i, j in within_radius(prints, first[last[first] > first + 1], last, radius):
            while True:
                a, b = root[i], root[j]
                apart = a != b
                if not apart.any():
                    break
                i, j, a, b = i[apart], j[apart], a[apart], b[apart]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root[root] != root).any():
                    root = root[root]
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def links_of(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` between the nodes of ``prints(fingerprint, node)`` that connect every pair within ``radius``.

    The 64 bits are cut into ``radius + 2`` blocks.  Two fingerprints within the radius agree in at least two of them,
    so they share a bucket of some pair of blocks.  A bucket's links span its components instead of listing all pairs.
    """
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    masks = [sum(1 << b for i in pair for b in range(edges[i], edges[i + 1]))
             for pair in combinations(range(radius + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    buckets = prints.select("fingerprint", "node", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed]))).select(
        "fingerprint", "node", F.xxhash64("pos", F.col("fingerprint").bitwiseAND(F.col("col"))).alias("bucket"))
    pieces = (buckets.groupBy("bucket").count().filter(F.col("count") > BUCKET_ROWS)
              .select("bucket", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("pieces")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("pieces")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda p: p != F.col("own"))
    split = (buckets.join(pieces, "bucket", "left").withColumn("own", own)
             .withColumn("other", F.explode(F.when(F.col("pieces") > 1, others).otherwise(F.array(F.lit(0)))))
             .withColumn("bucket", F.when(F.col("pieces") > 1, F.xxhash64(
                 "bucket", F.least("own", "other"), F.greatest("own", "other"))).otherwise(F.col("bucket"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        size = 0

        def links(rows: np.ndarray) -> pa.RecordBatch:
            i, j = spanning_links(rows[0], rows[1].view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(rows[2][i]), pa.array(rows[2][j])], ["a", "b"])

        for batch in batches:
            kept.append(np.stack([batch[c].to_numpy() for c in ("bucket", "fingerprint", "node")]))
            size += batch.num_rows
            if size >= STEP_ROWS:
                rows = np.concatenate(kept, axis=1)
                cut = np.searchsorted(rows[0], rows[0][-1])  # the last bucket may go on in the next batch
                if cut:
                    yield links(rows[:, :cut])
                kept, size = [rows[:, cut:]], rows.shape[1] - cut
        if size:
            yield links(np.concatenate(kept, axis=1))

    dealt = split.select("bucket", "fingerprint", "node").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """Return one row per document: ``doc_id, fingerprint, component_id``.

    Shingles are ``words`` words of the lower-cased text, split at ASCII white space; a shorter text is one shingle,
    and a text without words (null, empty, blank) has fingerprint zero.  Documents with equal fingerprints count as one
    node, so copies cost one comparison.  ``component_id`` is the smallest id reachable over links.

    Ids are longs.  A row without an id has no component and links nothing.  Repeated rows give repeated results.  An
    empty table gives an empty result.
    """
    prints = stored(fingerprints(id_and_text(docs, id_col, text_col), words), "near_dedup")
    nodes = stored(prints.filter("doc_id IS NOT NULL").groupBy("fingerprint")
                   .agg(F.min("doc_id").cast("long").alias("node")), "near_dedup")
    grouped = components(links_of(nodes, radius))
    of_print = nodes.join(grouped, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(of_print, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each component: that of the smallest id.

    Rows decide, not ids: of repeated rows one stays, and rows without an id are compared like others.
    """
    rows = by_row(docs, id_col)
    prints = stored(fingerprints(rows.select(F.col("row").alias("doc_id"), F.col("doc").getField(text_col).alias("text")),
                                 words).withColumnRenamed("doc_id", "row"), "near_dedup")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("row").alias("row")), "near_dedup")
    grouped = components(links_of(firsts.select("fingerprint", F.col("fingerprint").alias("node")), radius))
    stays = (firsts.join(grouped, F.col("fingerprint") == F.col("node"), "left")
             .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("row").alias("row")))
    return rows.join(stays.select("row"), "row", "left_semi").select("doc.*")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its SimHash and the smallest id among its near duplicates."""
    return near_duplicates(read_documents(spark, tables))
