"""Finding secrets in texts: known forms, and strings that look random.

A battery of tests tells a random string from a written one: how evenly it uses its encoding's alphabet, how often it
changes between kinds of characters, and how its neighbouring characters correlate.  False discoveries are controlled
over all strings of about the same length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshelf.llm.storage import id_and_text, read_documents, stored

ASSIGN = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Strings that the tests look at: words of an encoding's alphabet, long enough to tell.  An equals sign is padding at
#: the end of a string only; elsewhere it parts a name from its value, and both are looked at.
STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: Random by design but public: UUIDs.  The tests look at what is left of a string without them.
IDENTIFIER = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Fa-f])")
#: Fewest characters that the tests can judge.
SHORTEST = 20
#: Encodings from the smallest alphabet up; a string has the first that holds all its characters.
ENCODINGS = [("hex", "0123456789abcdef"), ("hex", "0123456789ABCDEF"), ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
             ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
             ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")]
#: Share of false discoveries that is accepted among the strings reported.
FALSE_DISCOVERIES = 0.01
#: P-values are counted in steps of this many powers of ten.
STEP = 0.05
#: In written words: chi-squared distance of letter use from an even one per character and letter, rate of changes
#: between lower case, upper case and digits, and correlation of vowels with the next character's.
WRITTEN_UNEVENNESS, WRITTEN_CHANGES, WRITTEN_CORRELATION = 0.7, 0.12, -0.3


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of secrets of known form, in order; per kind leftmost and not overlapping."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return [(start, end, ("assign", "access", "hex")[kind]) for start, end, kind in sorted(found, key=lambda x: (x[0], x[2]))]


def randomness(string: str) -> float:
    """Minus log10 of the probability that a written string passes the tests of randomness as well as this one.

    Strings of digits or of letters of one case count as written: numbers and words have no alphabet to fill.  So do
    UUIDs, with a few characters around them or none.
    """
    body = IDENTIFIER.sub("", string.rstrip("="))
    if len(body) < SHORTEST or body.isdigit() or body.isalpha() and (body.islower() or body.isupper()):
        return 0.0
    alphabet = next((a for _, a in ENCODINGS if set(body) <= set(a)), None)
    if not alphabet:
        return 0.0
    n, k = len(body), len(alphabet)
    uneven = sum(body.count(c) ** 2 for c in set(body)) * k / n - n
    far = n * WRITTEN_UNEVENNESS * k / 16  # written strings lie about this far off, beyond the k - 1 of random ones
    z = [(k - 1 + far - uneven) / math.sqrt(2 * (k - 1 + 2 * far))]
    classes = [c.isdigit() + 2 * c.isupper() for c in body]
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    z.append((changes - (n - 1) * WRITTEN_CHANGES) / math.sqrt((n - 1) * WRITTEN_CHANGES * (1 - WRITTEN_CHANGES)))
    vowels = [c in "aeiouAEIOU" for c in body]
    mean = sum(vowels) / n
    if 0 < mean < 1:
        serial = sum((a - mean) * (b - mean) for a, b in zip(vowels, vowels[1:])) / (n * mean * (1 - mean))
        z.append((serial - WRITTEN_CORRELATION) * math.sqrt(n))
    joint = min(sum(z) / math.sqrt(len(z)), 35.0)
    return -math.log10(max(math.erfc(joint / math.sqrt(2)) / 2, 1e-300))


def secrets_in(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Return one row per document: ``doc_id, known, random``, arrays of ``start, end, kind`` in order of start.

    ``random`` has the strings that pass the tests, by the Benjamini-Hochberg rule within each class of lengths (by
    powers of two), over all documents.  The rule works on counts of p-values in fixed steps, so nothing is sorted or
    gathered as a whole.  Positions are in characters, end exclusive.

    A null or empty text has two empty arrays.  Null and repeated ids are kept.  An empty table gives an empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
    known_type = pa.list_(pa.struct(span))
    tested_type = pa.list_(pa.struct([*span, ("size", pa.int32()), ("step", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, tested = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                known.append([{"start": s, "end": e, "kind": k} for s, e, k in known_secrets(text)])
                tested.append([{"start": m.start(), "end": m.end(), "kind": "random", "size": len(m[0]).bit_length(),
                                "step": int(randomness(m[0]) / STEP)} for m in STRING.finditer(text)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(known, known_type), pa.array(tested, tested_type)],
                                             ["doc_id", "known", "tested"])

    fields = "start: int, end: int, kind: string"
    scanned = stored(docs.mapInArrow(scan, f"doc_id {kind}, known array<struct<{fields}>>, "
                                           f"tested array<struct<{fields}, size: int, step: int>>"), "secret_scan")
    counts = scanned.select(F.explode("tested").alias("t")).groupBy("t.size", "t.step").count()
    sizes = Window.partitionBy("size")
    passed = (counts.withColumn("passed", F.sum("count").over(sizes.orderBy(F.desc("step"))))
              .withColumn("all", F.sum("count").over(sizes))
              .filter(F.pow(F.lit(10.0), -STEP * F.col("step")) <= F.lit(false_discoveries) * F.col("passed") / F.col("all"))
              .groupBy("size").agg(F.min("step").alias("least")))
    # One entry for each power of two that is the length of a string: 31 at most.
    least = F.broadcast(passed.agg(F.map_from_entries(F.collect_list(F.struct("size", "least"))).alias("least")))
    random = F.transform(F.filter("tested", lambda t: t["step"] >= F.element_at("least", t["size"])),
                         lambda t: F.struct(t["start"], t["end"], t["kind"]))
    return scanned.join(least).select("doc_id", "known", random.alias("random"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the number of secrets of each known form, their digest, and all spans found."""

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    rank = "CAST(array_position(array('assign', 'access', 'hex', 'random'), {}.kind) AS int)"
    by_start = (f"array_sort(concat(known, random), (a, b) -> IF(a.start <> b.start, a.start - b.start, "
                f"{rank.format('a')} - {rank.format('b')}))")
    return secrets_in(read_documents(spark, tables)).select(
        "doc_id", *[F.expr(f"CAST(size(filter(known, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}")
                    for k in ("assign", "access", "hex")],
        F.sha2(F.expr(joined("known")), 256).alias("base_sha256"), F.expr(joined(by_start)).alias("spans"))
