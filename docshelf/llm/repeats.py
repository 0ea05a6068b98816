"""Removal of passages that occur more than once in a corpus, by prefix-free parsing.

A passage of 200 bytes is repeated if the same bytes start anywhere else.  In suffix order such places are neighbours.
Sorting all suffixes of a corpus is out of reach, so rolling-hash triggers cut it twice:

* Across tasks, neighbouring places whose 200 bytes have the same trigger form a phrase.  Equal passages have equal
  triggers.  So a trigger that occurs once repeats nothing, and one that always has the same surroundings repeats them all.
* Only phrases with a common trigger but different surroundings are compared byte by byte.  A task cuts them into short
  phrases, sorts the suffixes of the distinct ones (the dictionary) and of their sequence (the parse), and combines both
  into the order of all places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.storage import read_documents, stored

#: Bytes that must be equal.
LENGTH = 200
#: Bytes that the trigger of a passage has.
TRIGGER = 64
#: Within a task: bytes of a trigger, and how many places there are to a trigger on average.
SHORT_TRIGGER, SHORT_PHRASE = 6, 24
#: Bytes that a task cuts or sorts at once.
SLICE = 1 << 20
#: A trigger with more different surroundings is not compared in one task, but by counting hashes of its passages.
CROWD = 4096

BASE = np.uint64(0x9E3779B97F4A7C15)
SYMBOLS = np.random.default_rng(200).integers(0, 1 << 64, 257, dtype=np.uint64)


class RollingHash:
    """Hashes of all parts of a sequence of symbols (0 to 256), from sums of powers modulo 2**64."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols) + 1, BASE))
        self.sums = np.append(np.uint64(0), np.cumsum(SYMBOLS[symbols] * powers[:-1]))
        self.shift = np.cumprod(np.full(len(symbols) + 1, np.uint64(pow(int(BASE), -1, 1 << 64))))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        h = (self.sums[starts + lengths] - self.sums[starts]) * self.shift[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    rows = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    to_the_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_the_start = np.minimum.accumulate(rows, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(to_the_end[:count], from_the_start[width - 1:width - 1 + count])


def slices(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts put together to about ``SLICE`` bytes; longer ones in pieces that overlap by a passage less one byte.

    Yields the bytes and, for each piece in them, where it ends, which text it is from and at which offset.
    """
    pieces, size = [], 0
    for row, text in enumerate(texts):
        for offset in range(0, len(text) - LENGTH + 1, SLICE):
            piece = text[offset:offset + SLICE + LENGTH - 1]
            pieces.append((piece, row, offset))
            size += len(piece)
            if size >= SLICE:
                yield _joined(pieces)
                pieces, size = [], 0
    if pieces:
        yield _joined(pieces)


def _joined(pieces: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(p[0] for p in pieces), dtype=np.uint8)
    return (data, np.cumsum([len(p[0]) for p in pieces]), np.array([p[1] for p in pieces]),
            np.array([p[2] for p in pieces]))


def cut_phrases(texts: list[bytes]) -> Iterator[tuple]:
    """Cut all places where a passage starts into phrases: neighbours whose passages have the same trigger.

    A passage's trigger is its part of ``TRIGGER`` bytes with the lowest hash, the first if there are several.  Yields
    arrays: hash of the trigger, hash of all bytes of the phrase's passages, text, first place, number of places.
    """
    for data, ends, rows, offsets in slices(texts):
        hashed = RollingHash(data)
        grams = hashed(np.arange(len(data) - TRIGGER + 1), TRIGGER)
        marked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        triggers = (lowest(marked, LENGTH - TRIGGER + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        begins = np.append(0, ends[:-1])
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        inside[begins] += 1
        inside[ends - LENGTH + 1] -= 1
        places = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        new = np.append(True, (np.diff(places) != 1) | (np.diff(triggers[places]) != 0))
        first = places[new]
        count = np.diff(np.append(np.flatnonzero(new), len(places)))
        piece = np.searchsorted(ends, first, side="right")
        yield (grams[triggers[first]], hashed(first, count + LENGTH - 1), rows[piece],
               first - begins[piece] + offsets[piece], count)


def ranks(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank of every suffix that starts in ``symbols`` and stops before its entry of ``ends``; equal suffixes tie.

    Suffixes are sorted by their first symbols, then by twice as many, until no tie is broken or a passage is covered.
    """
    spots, depth = np.arange(len(symbols)), 7
    rank = np.zeros(len(symbols), dtype=np.int64)
    for k in range(depth):
        at = spots + k
        rank = rank * 512 + np.where(at < ends, symbols[np.minimum(at, len(symbols) - 1)] + 1, 0)
    rank = np.unique(rank, return_inverse=True)[1] + 1
    while depth < LENGTH:
        follow = np.where(spots + depth < ends, rank[np.minimum(spots + depth, len(symbols) - 1)], 0)
        finer = np.unique(rank * (len(symbols) + 1) + follow, return_inverse=True)[1] + 1
        if finer.max() == rank.max():
            break
        rank, depth = finer, depth * 2
    return rank


def repeated_places(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Tell for each of ``places`` in ``data`` whether its passage starts at another of them too.

    Phrases reach from one short trigger to the end of the next, so no suffix of a phrase begins another one: the order
    of two places is that of the phrases' suffixes that start there or, if these are equal, that of what follows in the
    parse.  Equal passages are neighbours in this order.
    """
    symbols = np.append(data.astype(np.int64) + 1, np.zeros(SHORT_TRIGGER, dtype=np.int64))
    hashed = RollingHash(symbols)
    grams = hashed(np.arange(1, len(data)), SHORT_TRIGGER)
    starts = np.concatenate([[0], np.flatnonzero(grams % np.uint64(SHORT_PHRASE) == 0) + 1, [len(data)]])
    lengths = np.diff(starts) + SHORT_TRIGGER
    _, samples, word = np.unique(hashed(starts[:-1], lengths), return_index=True, return_inverse=True)

    begins = np.append(0, np.cumsum(lengths[samples]))
    inner = np.arange(begins[-1]) - np.repeat(begins[:-1], lengths[samples])
    dictionary = symbols[np.repeat(starts[samples], lengths[samples]) + inner]
    suffix_rank = ranks(dictionary, np.repeat(begins[1:], lengths[samples]))
    parse = suffix_rank[begins[word]]
    parse = np.unique(parse, return_inverse=True)[1]
    depth, parse_rank = 1, parse + 1
    while depth < LENGTH:
        follow = np.append(parse_rank[depth:], np.zeros(min(depth, len(parse)), dtype=np.int64))
        finer = np.unique(parse_rank * (len(parse) + 1) + follow, return_inverse=True)[1] + 1
        if finer.max() == parse_rank.max():
            break
        parse_rank, depth = finer, depth * 2

    phrase = np.searchsorted(starts, places, side="right") - 1
    suffix = suffix_rank[begins[word[phrase]] + places - starts[phrase]]
    order = np.lexsort((np.append(parse_rank, 0)[phrase + 1], suffix))
    passages = hashed(places, LENGTH)[order]
    same = passages[1:] == passages[:-1]
    repeated = np.zeros(len(places), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of true flags."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def compared(table: pa.Table) -> pa.RecordBatch:
    """Spans of repeated passages in the ``lone`` stretches of ``table``, which holds all stretches of its triggers."""
    sizes = np.array([len(b.as_py()) for b in table["bytes"]])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(table["bytes"].to_pylist()), dtype=np.uint8)
    starts = sizes - LENGTH + 1
    place = np.repeat(begins, starts) + np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
    stretch = np.repeat(np.arange(len(sizes)), starts)
    hit = np.zeros(len(data), dtype=bool)  # places of one stretch are apart from the next one's
    hit[place] = repeated_places(data, place) & table["lone"].to_numpy()[stretch]
    first, last = runs(hit)
    row = np.searchsorted(begins, first, side="right") - 1
    shift = table["start"].to_numpy()[row] - begins[row]
    return pa.RecordBatch.from_arrays(
        [table["key"].combine_chunks().take(pa.array(row)), pa.array(first + shift), pa.array(last + shift + LENGTH)],
        ["key", "start", "end"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``key, spans`` for ``texts(key, text)``: where passages lie that start anywhere else too, in bytes.

    ``key`` is a digest of the text.  Copies of a text have the same key and are passages of each other.
    """
    spans = "key binary, start long, end long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trigger, stretch, row, start, count in cut_phrases(batch["text"].cast(pa.binary()).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger.view(np.int64)), pa.array(stretch.view(np.int64)),
                     batch["key"].take(pa.array(row)), pa.array(start), pa.array(count)],
                    ["trigger", "stretch", "key", "start", "places"])

    phrases = texts.select("key", "text").mapInArrow(
        cut, "trigger long, stretch long, key binary, start long, places long")
    shared = (phrases.groupBy("trigger").agg(F.count("*").alias("n"), F.min("stretch").alias("low"),
                                             F.max("stretch").alias("high"))
              .filter("n > 1").select("trigger", F.expr("low = high").alias("alike")))
    shared = stored(shared, "repeats")  # joined as a table, so that Spark can split the rows of a frequent trigger
    found = stored(phrases.join(shared, "trigger"), "repeats")
    kinds = stored(found.filter("NOT alike").groupBy("trigger", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "places")).alias("at")), "repeats")
    again = kinds.filter("copies > 1").select("trigger", "stretch")
    whole = found.filter("alike").unionByName(found.filter("NOT alike").join(again, ["trigger", "stretch"], "left_semi"))
    whole = whole.select("key", "start", (F.col("start") + F.col("places") + LENGTH - 1).alias("end"))

    crowds = kinds.groupBy("trigger").count().filter(F.col("count") > CROWD).select("trigger", F.lit(True).alias("crowd"))
    wanted = (kinds.join(crowds, "trigger", "left")
              .groupBy("at.key").agg(F.collect_list(F.struct(
                  "trigger", "at.start", "at.places", F.expr("copies = 1").alias("lone"),
                  F.col("crowd").isNotNull().alias("crowd"))).alias("parts")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, parts in zip(batch["key"], batch["text"].cast(pa.binary()), batch["parts"]):
                text, parts = text.as_py(), parts.as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"key": key.as_py(), "bytes": text[p["start"]:p["start"] + p["places"] + LENGTH - 1],
                      "trigger": p["trigger"], "start": p["start"], "lone": p["lone"], "crowd": p["crowd"]}
                     for p in parts], schema=stretch_type)

    stretch_type = pa.schema([("trigger", pa.int64()), ("key", pa.binary()), ("start", pa.int64()), ("lone", pa.bool_()),
                              ("crowd", pa.bool_()), ("bytes", pa.binary())])
    stretches = stored(texts.select("key", "text").join(wanted, "key").mapInArrow(
        cut_out, "trigger long, key binary, start long, lone boolean, crowd boolean, bytes binary")
        .dropDuplicates(["trigger", "key", "start"]), "repeats")  # of the copies of a text one is enough

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in batches:
            kept.append(batch)
            size += batch["bytes"].nbytes
            if size >= SLICE:
                table = pa.Table.from_batches(kept).combine_chunks()
                triggers = table["trigger"].to_numpy()
                cut = int(np.searchsorted(triggers, triggers[-1]))  # the last trigger may go on in the next batch
                for part in _whole_groups(table.slice(0, cut), triggers[:cut]):
                    yield compared(part)
                kept = table.slice(cut).to_batches()
                size = sum(b["bytes"].nbytes for b in kept)
        if kept:
            table = pa.Table.from_batches(kept).combine_chunks()
            for part in _whole_groups(table, table["trigger"].to_numpy()):
                yield compared(part)

    few = (stretches.filter("NOT crowd").drop("crowd").repartition("trigger").sortWithinPartitions("trigger")
           .mapInArrow(compare, spans))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["bytes"]):
                data = np.frombuffer(text.as_py(), dtype=np.uint8)
                places = np.arange(len(data) - LENGTH + 1)
                same = pa.array(np.full(len(places), row))
                yield pa.RecordBatch.from_arrays(
                    [batch["trigger"].take(same), pa.array(RollingHash(data)(places, LENGTH).view(np.int64)),
                     batch["key"].take(same), pa.array(places + batch["start"][row].as_py()), batch["lone"].take(same)],
                    ["trigger", "passage", "key", "start", "lone"])

    many = stretches.filter("crowd").mapInArrow(
        passages, "trigger long, passage long, key binary, start long, lone boolean")
    twice = many.groupBy("trigger", "passage").count().filter("count > 1").select("trigger", "passage")
    many = many.filter("lone").join(twice, ["trigger", "passage"], "left_semi").select(
        "key", "start", (F.col("start") + LENGTH).alias("end"))
    return stored(whole.unionByName(few).unionByName(many)
                  .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeats")


def _whole_groups(table: pa.Table, triggers: np.ndarray) -> Iterator[pa.Table]:
    """Parts of a table sorted by trigger, of about ``SLICE`` bytes, that split no trigger."""
    ends = np.append(np.flatnonzero(np.diff(triggers)) + 1, len(triggers))
    start, width = 0, 2 * LENGTH
    for end in ends:
        if end > start and ((end - start) * width >= SLICE or end == len(triggers)):
            yield table.slice(start, end - start).combine_chunks()
            start = end


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans as maximal runs: those that overlap or touch are one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per document: ``doc_id, n_bytes, removed, kept``.

    ``removed`` lists the runs (``start, end`` in UTF-8 bytes) covered by passages of 200 bytes that start anywhere else
    too, in the same document or another; overlaps count.  ``kept`` holds the other bytes, put together.

    A null text is empty, and texts of under 200 bytes stay whole.  Documents are told apart by row, so null and repeated
    ids are no matter: a repeated row is a copy and is removed like one.  An empty table gives an empty result.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    docs = docs.select(docs[id_col].alias("doc_id"), text.alias("text"), F.unhex(F.md5(text)).alias("key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            texts = batch["text"].cast(pa.binary())
            for text, spans in zip(texts, batch["spans"]):
                gone = merged(spans.as_py() or [])
                removed.append([{"start": a, "end": b} for a, b in gone])
                edges = [0, *(e for pair in gone for e in pair), len(text.as_py())]
                kept.append(b"".join(text.as_py()[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(texts).cast(pa.int64()), pa.array(removed, run),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return docs.join(repeated_spans(docs), "key", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's size, what repeated passages take of it, and the SHA-256 of what is left."""
    return without_repeats(read_documents(spark, tables)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
