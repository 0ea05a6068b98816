"""Language identification for texts that may mix languages.

Script ranges narrow each word's candidate languages.  Letter trigrams score the word under each candidate, and Viterbi
decoding with a penalty for switching labels spans of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.storage import by_row, id_and_text, read_documents

UNKNOWN = "und"
#: Cost of a change of language between two words, in natural-log units.
SWITCH_PENALTY = 12.0
#: Trigrams are counted in this many buckets.
BUCKETS = 1 << 16
#: A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
#: Characters that a task scores at once.
BLOCK_CHARS = 1 << 20
#: Bytes of text whose words a task holds at once.
PORTION_BYTES = 4 << 20

#: First and last code point of the main blocks of each script; other letters share script 1.
SCRIPTS = [
    ("Latin", 0x0041, 0x024F), ("Latin", 0x1E00, 0x1EFF), ("Greek", 0x0370, 0x03FF), ("Cyrillic", 0x0400, 0x052F),
    ("Armenian", 0x0530, 0x058F), ("Hebrew", 0x0590, 0x05FF), ("Arabic", 0x0600, 0x077F),
    ("Devanagari", 0x0900, 0x097F), ("Bengali", 0x0980, 0x09FF), ("Tamil", 0x0B80, 0x0BFF), ("Thai", 0x0E00, 0x0E7F),
    ("Georgian", 0x10A0, 0x10FF), ("Hangul", 0x1100, 0x11FF), ("Hangul", 0xAC00, 0xD7AF), ("Kana", 0x3040, 0x30FF),
    ("Han", 0x3400, 0x9FFF), ("Han", 0x20000, 0x3134F),
]


class Model(NamedTuple):
    #: By code point: the lower-case letter, and the script (0: no letter).
    lower: np.ndarray
    script: np.ndarray
    languages: list[str]
    #: Log probability of a trigram bucket, by language.
    trigrams: np.ndarray
    #: 0 where a language uses a script, else a cost that rules it out.
    scripts: np.ndarray


def letters() -> tuple[np.ndarray, np.ndarray]:
    """The lower-case letter and the script of every code point."""
    every = [chr(c) for c in range(0x110000)]
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in every], dtype=np.uint32)
    script = np.array([c.isalpha() for c in every], dtype=np.uint8)
    names = ["", "other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]
    for name, first, last in SCRIPTS:
        script[first:last + 1] *= np.uint8(names.index(name))
    return lower, script


def blocks(texts: list[str | None]) -> Iterator[list[tuple[int, int, str]]]:
    """Whole texts in blocks of (number of the text, start, piece); a long text is cut, after a blank if it has one."""
    block, size = [], 0
    for number, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            end = start + BLOCK_CHARS
            if end < len(text):
                end = text.rfind(" ", start, end) + 1 or end
            piece = text[start:end]
            if block and size + len(piece) > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append((number, start, piece))
            size += len(piece)
            start += len(piece)
    if block:
        yield block


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``PORTION_BYTES`` of text; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PORTION_BYTES, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
        yield batch.slice(start, end - start)


def trigrams(text: str, lower: np.ndarray, scripts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the letters of a text, each letter's script, and the bucket of the trigram around it."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    script = scripts[codes]
    known = np.zeros(len(codes) + 2, dtype=np.uint32)
    known[1:-1] = np.where(script > 0, lower[codes], 0)
    at = np.flatnonzero(script)
    mixed = (known[at] * np.uint32(2654435761) ^ known[at + 1] * np.uint32(2246822519)
             ^ known[at + 2] * np.uint32(3266489917))
    mixed ^= mixed >> np.uint32(15)
    return at, script[at], (mixed * np.uint32(668265263)) >> np.uint32(16)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count letter trigrams per language over all rows of ``docs`` that have a language.

    The counts that reach the driver have a fixed bound: one per language, and trigram bucket or script.
    """
    spark, table = docs.sparkSession, letters()
    shared = spark.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for lang in set(langs):
                own = totals.setdefault(lang, np.zeros(BUCKETS + 256, dtype=np.int64))
                for block in blocks([t.as_py() for t, x in zip(batch["text"], langs) if x == lang]):
                    _, script, bucket = trigrams("\n".join(piece for _, _, piece in block), *shared.value)
                    own[:BUCKETS] += np.bincount(bucket, minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(script, minlength=256)
        for lang, own in totals.items():
            key = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(key), pa.string()), pa.array(key),
                                              pa.array(own[key])], ["lang", "key", "n"])

    rows = (docs.select(docs[text_col].alias("text"), docs[lang_col].alias("lang")).filter("lang IS NOT NULL")
            .mapInArrow(count, "lang string, key long, n long")
            .groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow())
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    counts = np.zeros((BUCKETS + 256, len(languages)))
    place = {lang: i for i, lang in enumerate(languages)}
    counts[rows["key"].to_numpy(), [place[x] for x in names]] = rows["n"].to_numpy()
    grams, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    return Model(*table, languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                 np.where(uses, 0, -1e4).astype(np.float32))


def decode(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word: Viterbi over each text's words, all texts in step.

    Words lie text after text in ``scores`` (word, language).
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts with more than so many words
    number = np.min_scalar_type(scores.shape[1])
    came = np.empty(scores.shape, dtype=number)
    stay = np.arange(scores.shape[1], dtype=number)
    value = np.zeros((len(sizes), scores.shape[1]), dtype=np.float64)
    for t in range(longest):
        now, k = value[:active[t]], active[t]
        best = now.argmax(axis=1)
        switched = now[np.arange(k), best][:, None] - penalty
        came[starts[:k] + t] = np.where(now >= switched, stay, best[:, None])
        value[:k] = np.maximum(now, switched) + scores[starts[:k] + t]
    labels = np.empty(len(scores), dtype=number)
    label = value.argmax(axis=1).astype(number)
    for t in reversed(range(longest)):
        at = starts[:active[t]] + t
        labels[at] = label[:active[t]]
        label[:active[t]] = came[at, label[:active[t]]]
    return labels


def label_words(texts: list[str | None], model: Model, penalty: float) -> dict[str, np.ndarray]:
    """All words of the texts, in order: number of the text, start, end and language of each."""
    words = {"text": [], "start": [], "end": []}
    scores = []
    for block in blocks(texts):
        numbers, starts, pieces = zip(*block)
        at, script, bucket = trigrams("\n".join(pieces), model.lower, model.script)
        if not len(at):
            continue
        first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        begins = np.cumsum([0] + [len(p) + 1 for p in pieces])
        piece = np.searchsorted(begins, at[first], side="right") - 1
        start = at[first] - begins[piece] + np.array(starts)[piece]
        words["text"].append(np.array(numbers)[piece])
        words["start"].append(start)
        words["end"].append(start + np.diff(np.append(first, len(at))))
        scores.append(np.add.reduceat(model.trigrams[bucket], first, axis=0) + model.scripts[script[first]])
    if not scores:
        return {k: np.zeros(0, dtype=np.int64) for k in [*words, "language"]}
    found = {k: np.concatenate(v) for k, v in words.items()}
    starts = np.flatnonzero(np.diff(found["text"], prepend=-1))
    sizes = np.diff(np.append(starts, len(found["text"])))
    return found | {"language": decode(np.concatenate(scores), starts, sizes, penalty).astype(np.int64)}


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
             penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Return one row per document: ``doc_id, lang_pred, score, spans``.

    ``lang_pred`` is the language of most letters and ``score`` its share of them; on a tie the first language by name
    wins.  ``spans`` (``start, end, lang``, in characters, end exclusive) covers the words from the first to the last of
    each run of one language.  A text without letters (null, empty, digits) is ``und`` with score 0 and no span, and so
    is every text if the model has seen no language.  Ids are passed through, null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, span = Model(*shared.value), pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        kinds = len(names)
        for batch in (portion for batch in batches for portion in portions(batch)):
            n = batch.num_rows
            words = label_words(batch["text"].to_pylist() if kinds > 1 else [], model, penalty)
            text, lang = words["text"], words["language"]
            share = np.bincount(text * kinds + lang, words["end"] - words["start"], n * kinds).reshape(n, kinds)
            total = share.sum(axis=1)
            best = np.where(total > 0, share.argmax(axis=1), kinds - 1)
            first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0))
            last = np.append(first[1:], len(text))[:len(first)] - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(words["start"][first], pa.int32()), pa.array(words["end"][last], pa.int32()),
                 pa.array(names[lang[first]], pa.string())], fields=list(span))
            offsets = np.searchsorted(text[first], np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(share.max(axis=1) / np.maximum(total, 1)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
                ["doc_id", "lang_pred", "score", "spans"])

    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(label, f"doc_id {kind}, lang_pred string, score double, "
                                  "spans array<struct<start: int, end: int, lang: string>>")


def held_out(id_col: Column) -> Column:
    """A third of the documents, which no model is trained on."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 3 == 1, F.lit(False))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, lang)``, all columns, whose text has words of a language seen in training."""
    model = train(docs.filter(~held_out(docs["doc_id"])))
    rows = by_row(docs)
    found = identify(rows.select("row", "doc.text"), model, id_col="row")
    rejected = found.filter(F.col("lang_pred") == UNKNOWN).select(F.col("doc_id").alias("row"))
    return rows.join(rejected, "row", "left_anti").select("doc.*")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language, spans and held-out mark of every document, by a model of the other documents' labels."""
    docs = read_documents(spark, tables)
    found = identify(docs, train(docs.filter(~held_out(docs["doc_id"]))))
    return found.withColumn("held_out", held_out(F.col("doc_id")))
