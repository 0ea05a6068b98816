"""Text quality by the votes of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.language import blocks
from docshelf.llm.storage import id_and_text, read_documents

#: Labelled documents that vote.  They are the model, which every task holds; more don't change it much.
VOTERS = 4000
NEIGHBOURS = 25
DIMENSIONS = 64
#: Terms are counted in two ranges of this many buckets: words' forms, and words.
BUCKETS = 1024
#: Documents that are compared at once.
BLOCK_DOCS = 256
GOOD = 0.7


class Model(NamedTuple):
    #: By code point: 0 white space, 1 lower-case and other letters, 2 upper case, 3 digits, else the character's own.
    classes: np.ndarray
    #: Terms by dimensions, inverse document frequencies included.
    projection: np.ndarray
    #: Labelled documents by dimensions, each of length 1, and their labels.
    voters: np.ndarray
    labels: np.ndarray


def character_classes() -> np.ndarray:
    every = map(chr, range(0x110000))
    return np.array([0 if c.isspace() else 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit()
                     else 4 + ord(c) % 251 for c in every], dtype=np.uint8)


def run_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each run of values; ``first`` has the runs' first positions."""
    place = np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(31)) * (2 * place.astype(np.uint64) + np.uint64(1))
    total = np.add.reduceat(mixed, first)
    return (total ^ total >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)


def term_counts(texts: list[str | None], classes: np.ndarray) -> np.ndarray:
    """How often each text has each term.

    Terms are words, and words' forms: the order of lower case, upper case, digits and signs in a word, and whether the
    word repeats the one before.
    """
    counts = np.zeros((len(texts), 2 * BUCKETS), dtype=np.float32)
    for block in blocks(texts):
        numbers, _, pieces = zip(*block)
        codes = np.frombuffer("\n".join(pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        kinds = classes[codes]
        at = np.flatnonzero(kinds)
        if not len(at):
            continue
        starts = np.diff(at, prepend=-2) > 1
        first = np.flatnonzero(starts)
        words = run_hashes(codes[at], first)
        kind = kinds[at]
        turn = np.flatnonzero(starts | (np.diff(kind, prepend=0) != 0))
        forms = run_hashes(kind[turn], np.searchsorted(turn, first))
        begins = np.cumsum([0] + [len(p) + 1 for p in pieces])
        piece = np.searchsorted(begins, at[first], side="right") - 1
        repeats = np.append(False, (words[1:] == words[:-1]) & (piece[1:] == piece[:-1]))
        row = np.array(numbers)[piece] * (2 * BUCKETS)
        terms = np.concatenate([row + ((forms * np.uint64(2) + repeats) % np.uint64(BUCKETS)).astype(np.int64),
                                row + BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64)])
        counts += np.bincount(terms, minlength=counts.size).reshape(counts.shape)
    return counts


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def train(docs: DataFrame, labels: DataFrame, voters: int = VOTERS) -> Model:
    """Fit the space and take the voters from ``docs(doc_id, text)`` with ``labels(doc_id, label)``.

    At most ``voters`` labelled documents, chosen by a hash of their id, so the driver gets a matrix of fixed size.
    """
    classes = character_classes()
    shared = docs.sparkSession.sparkContext.broadcast(classes)
    chosen = (labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(voters))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                rows = term_counts(part["text"].to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], pa.array([r.tobytes() for r in rows])],
                                                 ["doc_id", "label", "terms"])

    found = (docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("label").cast("double"))
             .mapInArrow(count, "doc_id long, label double, terms binary").toArrow().sort_by("doc_id"))
    counts = np.frombuffer(b"".join(found["terms"].to_pylist()), dtype=np.float32).reshape(-1, 2 * BUCKETS)
    weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32)
    vectors = unit_rows(np.log1p(counts) * weight)
    _, axes = np.linalg.eigh(vectors.T @ vectors)  # the right singular vectors, the strongest last
    projection = weight[:, None] * axes[:, -DIMENSIONS:].astype(np.float32)
    return Model(classes, projection, unit_rows(np.log1p(counts) @ projection), found["label"].to_numpy())


def votes(counts: np.ndarray, model: Model) -> np.ndarray:
    """The share of label 1 among the nearest voters, weighted by cosine similarity."""
    if not len(model.voters):
        return np.full(len(counts), 0.5)
    near = unit_rows(np.log1p(counts) @ model.projection) @ model.voters.T
    k = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 2 + 1e-6
    return (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, score`` for every document; a higher score makes label 1 likelier.

    Every document meets every voter, in blocks of documents.  Texts without terms (null, empty, blank) are equally far
    from all voters and get a score from some of them; without any voter every score is 0.5.  Null and repeated ids are
    kept.  An empty table gives an empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                found = votes(term_counts(part["text"].to_pylist(), model.classes), model)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.mapInArrow(vote, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(id_col: Column) -> Column:
    """A quarter of the documents, whose labels no model sees."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, by a model of the labels that are not held out."""
    docs = read_documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out(F.col("doc_id")))
    model = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= GOOD).cast("int").alias("predicted"))
