"""Packing documents into training sequences by reciprocal-capacity classes (harmonic packing).

A piece of ``n`` tokens is in class ``capacity // n``: so many pieces of the class fit a sequence, whatever their
exact lengths.  Every sequence of a class takes that fixed number, so sequences are filled without a search.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshelf.llm.storage import id_and_text, numbered, parts_of, read_documents, stored

CAPACITY = 4096
END = 2
VOCABULARY = "word_bpe_49k.json"
#: A piece is cut further while it would leave more than one part in so many of its place in a sequence empty.
SLACK = 16

_LETTER, _DIGIT, _SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
#: The vocabulary's own split into words, for lower-case Latin-1 text.
WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^{_SPACE}{_LETTER}{_DIGIT}]+")

#: The vocabulary spells bytes as characters: printable ones as themselves, the others from code point 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def cut(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces: full sequences, then pieces that nearly fill a place of their class."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        per_sequence = capacity // rest
        place = capacity // per_sequence
        piece = rest if (place - rest) * SLACK <= place else capacity // (per_sequence + 1)
        lengths.append(piece)
        rest -= piece
    return lengths


class Ids(dict):
    """Token ids of words as little-endian unsigned 32-bit integers, looked up when a word first occurs."""

    def __init__(self, tokenize):
        super().__init__()
        self.tokenize = tokenize

    def __missing__(self, word):
        if len(self) > 500_000:  # the words are looked up anew when they occur again
            self.clear()
        ids = self.tokenize(word)
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class Encoder:
    """Token ids of whole texts.  The tokenizer sees each different word once per task; no token crosses white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(path)
        tokenize = whole.model.tokenize
        self.specials = [t.content for t in whole.get_added_tokens_decoder().values()]
        self.plain = Ids(lambda w: [t.id for t in tokenize(w if w.isascii() and w.isprintable() else
                                                           w.encode().decode("latin-1").translate(SPELLING))])
        self.other = Ids(lambda w: whole.encode(w.decode(), add_special_tokens=False).ids)

    def ids(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            plain = not ("<|" in text and any(s in text for s in self.specials))
        except UnicodeEncodeError:
            plain = False
        if plain:
            return b"".join(map(self.plain.__getitem__, WORDS.findall(text.lower())))
        return b"".join(map(self.other.__getitem__, text.encode("utf-8", "replace").split()))


def pieces_of(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs(doc_id, text)``, end each document with the id 2 and cut it into pieces."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        encoder, end = Encoder(tokenizer), np.array([END], dtype="<u4").tobytes()
        for batch in batches:
            rows, starts, lengths, sums, sizes, ids = [], [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                encoded = encoder.ids(text.as_py() or "") + end
                start = 0
                for length in cut(len(encoded) // 4, capacity):
                    piece = encoded[4 * start:4 * (start + length)]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    sums.append(zlib.crc32(piece))
                    sizes.append(len(encoded) // 4)
                    if with_ids:
                        ids.append(np.frombuffer(piece, dtype="<i4"))
                    start += length
            columns = {"doc_id": batch["doc_id"].take(pa.array(rows, pa.int32())), "start": pa.array(starts, pa.int64()),
                       "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
                       "doc_tokens": pa.array(sizes, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(tokenize, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
                           + ", ids array<int>" * with_ids)


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each in the first sequence with room."""
    free = np.full(len(lengths), capacity)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        s = int(np.argmax(free >= lengths[i]))
        sequence[i], offset[i] = s, capacity - free[s]
        free[s] -= lengths[i]
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
         with_ids: bool = True) -> DataFrame:
    """Return one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and its ``ids``.

    Pieces of a class are numbered without gaps across all workers and fill sequences by that number.  One sequence per
    class is left part-filled at most; the pieces of these, fewer than ``capacity`` per class whatever the input, are
    packed together first-fit.

    A null or empty text is one piece with the end id alone.  Null and repeated ids are packed like any other row.  An
    empty table gives no piece.
    """
    pieces = stored(pieces_of(id_and_text(docs, id_col, text_col), tokenizer, capacity, with_ids)
                    .withColumn("piece", F.monotonically_increasing_id()), "packing")
    by_piece = F.pmod(F.xxhash64("piece"), F.lit(parts_of(docs.sparkSession)))
    placed = numbered(pieces.select("piece", "length", F.expr(f"{capacity} div length").alias("per_sequence")),
                      ["per_sequence"], by_piece, [F.col("piece")], "place")
    placed = placed.withColumn("bin", F.expr("place div per_sequence"))
    in_bin = Window.partitionBy("per_sequence", "bin")
    placed = stored(placed.withColumns({
        "filled": F.count("*").over(in_bin) == F.col("per_sequence"),
        "offset": F.coalesce(F.sum("length").over(
            in_bin.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))}), "packing")

    def together(rest: pd.DataFrame) -> pd.DataFrame:
        rest = rest.sort_values("piece")
        sequence, offset = first_fit(rest["length"].to_numpy(), capacity)
        return pd.DataFrame({"piece": rest["piece"], "sequence_id": sequence * (capacity + 1), "offset": offset})

    # Sequences of a class end in its number, mixed ones in zero.
    full = placed.filter("filled").select(
        "piece", (F.col("bin") * (capacity + 1) + F.col("per_sequence")).alias("sequence_id"), "offset")
    mixed = placed.filter("NOT filled").select("piece", "length").groupBy().applyInPandas(
        together, "piece long, sequence_id long, offset long")
    return pieces.join(full.unionByName(mixed), "piece").drop("piece")


def vocabulary() -> str:
    """Path of the vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack(read_documents(spark, tables), vocabulary(), with_ids=False)
