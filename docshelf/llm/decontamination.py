"""Finding benchmark items in training documents by greedy string tiling.

Runs of words that a document shares with an item are joined to tiles, the longest first, so an item is also found when
its sentences stand in another order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.storage import by_row, id_and_text, read_documents

#: Words of a seed, and of the shortest tile.
SEED_WORDS = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.5
#: Bytes of benchmark text that are sent to every task at once; a larger benchmark is taken in several passes.
BLOCK_BYTES = 8 << 20

#: Scripts that put no blanks between words: Thai to Tibetan, Burmese, Khmer, Japanese syllables, Chinese characters.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: A run of letters and digits, or one character of a script without blanks.
WORD = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")
BASE, MODULUS = 1_000_003, (1 << 61) - 1


class Items(NamedTuple):
    """Benchmark items as word numbers, and where each seed occurs."""

    ids: list[int]
    vocabulary: dict[str, int]
    words: list[np.ndarray]
    #: Sorted hashes of the seeds, and the item of each.
    seeds: np.ndarray
    seed_items: np.ndarray
    #: Items shorter than a seed: by number of words, the hash of all their words and the items that have it.
    short: dict[int, dict[int, list[int]]]


def seed_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words (wrapping 64-bit arithmetic)."""
    n = max(0, len(words) - size + 1)
    value = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n].astype(np.uint64) + np.uint64(1)
        value ^= value >> np.uint64(29)
    return value


def prepare(rows: list[tuple[int, str | None]], seed: int) -> Items:
    vocabulary: dict[str, int] = {}
    words = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in WORD.findall((text or "").lower())],
                      dtype=np.int64) for _, text in rows]
    hashes = [seed_hashes(w, seed) for w in words]
    every = np.concatenate([np.zeros(0, dtype=np.uint64), *hashes])
    owner = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
    order = np.argsort(every, kind="stable")
    short: dict[int, dict[int, list[int]]] = {}
    for number, item in enumerate(words):
        if 1 < len(item) < seed:
            short.setdefault(len(item), {}).setdefault(int(seed_hashes(item, len(item))[0]), []).append(number)
    return Items([i for i, _ in rows], vocabulary, words, every[order], owner[order], short)


def rolling(words: list[int], size: int) -> Iterator[int]:
    """Karp-Rabin hashes of all runs of ``size`` words, each made from the one before."""
    value, top = 0, pow(BASE, size, MODULUS)
    for i, w in enumerate(words):
        value = (value * BASE + w + 1) % MODULUS
        if i >= size:
            value = (value - (words[i - size] + 1) * top) % MODULUS
        if i >= size - 1:
            yield value


def longest_match(text: list[int], item: list[int]) -> tuple[int, int, int]:
    """Start in the text, start in the item and length of a longest common run; negative words match nothing."""
    best, low, high = (0, 0, 0), 1, min(len(text), len(item))
    while low <= high:  # a run of some length holds runs of every smaller length
        size = (low + high) // 2
        places: dict[int, list[int]] = {}
        for at, value in enumerate(rolling(item, size)):
            places.setdefault(value, []).append(at)
        found = next(((i, j, size) for i, value in enumerate(rolling(text, size)) for j in places.get(value, ())
                      if text[i:i + size] == item[j:j + size]), None)
        if found:
            best, low = found, size + 1
        else:
            high = size - 1
    return best


def tile(text: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in the text, start in the item, words): the longest unmarked match first, none overlapping."""
    text, item = text.tolist(), item.tolist()
    tiles, marks = [], -2
    while True:
        i, j, size = longest_match(text, item)
        if size < shortest:
            return tiles
        tiles.append((i, j, size))
        text[i:i + size] = range(marks, marks - size, -1)  # every mark is a word of its own
        marks -= size
        item[j:j + size] = range(marks, marks - size, -1)
        marks -= size


def short_matches(words: np.ndarray, items: Items) -> Iterator[tuple[int, float, list]]:
    """Items shorter than a seed whose words all stand in a row, each with its first place."""
    for size, owners in items.short.items():
        hashes = seed_hashes(words, size)
        for at in np.intersect1d(hashes, np.fromiter(owners, np.uint64), return_indices=True)[1]:
            for number in owners[int(hashes[at])]:
                if np.array_equal(words[at:at + size], items.words[number]):
                    yield number, 1.0, [{"start": int(at), "item_start": 0, "words": size}]


def matches(text: str, items: Items, seed: int, coverage: float) -> Iterator[tuple[int, float, list]]:
    """Items that tiles of the text cover enough: number of the item, covered share, tiles."""
    known = items.vocabulary
    words = np.array([known.get(w, -1) for w in WORD.findall(text.lower())], dtype=np.int64)
    yield from short_matches(words, items)
    unknown = np.append(0, np.cumsum(words < 0))
    inside = np.flatnonzero(unknown[seed:] == unknown[:-seed]) if len(words) >= seed else words[:0]
    if not len(inside):
        return
    hashes = seed_hashes(words, seed)[inside]
    first, last = np.searchsorted(items.seeds, hashes), np.searchsorted(items.seeds, hashes, side="right")
    hit = last > first
    inside, first, last = inside[hit], first[hit], last[hit]
    at = np.repeat(inside, last - first)
    seeds_before = np.cumsum(last - first) - (last - first)
    which = items.seed_items[np.arange(len(at)) + np.repeat(first - seeds_before, last - first)]
    order = np.argsort(which, kind="stable")
    which, at = which[order], at[order]
    for places, number in zip(np.split(at, np.flatnonzero(np.diff(which)) + 1), np.unique(which)):
        item = items.words[number]
        near = np.unique((np.unique(places)[:, None] + np.arange(seed)).ravel())  # only words in seeds can be in tiles
        if np.isin(item, words[near]).sum() < coverage * len(item):
            continue
        breaks = np.flatnonzero(np.diff(near) > 1) + 1
        part = np.insert(words[near], breaks, -1 - len(items.vocabulary) - np.arange(len(breaks)) - (1 << 40))
        place = np.insert(near, breaks, -1)
        tiles = tile(part, item, seed)
        share = sum(size for _, _, size in tiles) / len(item)
        if share >= coverage:
            yield int(number), share, [{"start": int(place[i]), "item_start": j, "words": size} for i, j, size in tiles]


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", seed: int = SEED_WORDS,
                 coverage: float = COVERAGE) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` for every document and item with enough of the item's words tiled.

    ``tiles`` (``start, item_start, words``) counts words of the lower-cased text: runs of letters and digits, and single
    characters of scripts without blanks.  A tile has ``seed`` words at least.  An item with fewer words is found where
    all of them stand in a row; a single word tells nothing, so an item of one word is in no document.  Null and empty
    texts match nothing, null and repeated ids are passed through, and an empty table on either side gives an empty
    result.

    Tasks get the benchmark in blocks of bounded size.  Each block is one pass over the documents, without a shuffle.
    """
    items = benchmark.select(benchmark[item_id_col].cast("long").alias("item_id"),
                             benchmark[item_text_col].alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // BLOCK_BYTES + 1
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, item_id long, coverage double, "
              "tiles array<struct<start: int, item_start: int, words: int>>")
    tiles_type = pa.list_(pa.struct([("start", pa.int32()), ("item_start", pa.int32()), ("words", pa.int32())]))

    def search(number: int) -> DataFrame:
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        rows = sorted(((r.item_id, r.text) for r in block.collect()), key=repr)
        shared = docs.sparkSession.sparkContext.broadcast(tuple(prepare(rows, seed)))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(*shared.value)
            for batch in batches:
                found = [(row, *match) for row, text in enumerate(batch["text"])
                         for match in matches(text.as_py() or "", known, seed, coverage)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([f[0] for f in found], pa.int32())),
                     pa.array([known.ids[f[1]] for f in found], pa.int64()),
                     pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], tiles_type)],
                    ["doc_id", "item_id", "coverage", "tiles"])

        return docs.mapInArrow(find, schema)

    return reduce(DataFrame.unionByName, map(search, range(passes)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text)``, all columns, in whose own text no benchmark item is found."""
    rows = by_row(docs)
    found = contaminated(rows.select("row", "doc.text"), benchmark, id_col="row").select(F.col("doc_id").alias("row"))
    return rows.join(found.distinct(), "row", "left_anti").select("doc.*")


def documents_with_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds items of the benchmark table, with the items and their tiles."""
    return contaminated(read_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
