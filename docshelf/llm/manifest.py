"""A Merkle manifest of a dataset: one root digest, and for every row what is needed to check or replace it.

Rows are the leaves of one tree per group; the trees' roots are the leaves of the tree that ends in the dataset's root.
Every 16 neighbouring nodes have one parent.  A parent keeps a copy of its hash state before each child, so a changed row
is folded into a new root by resuming these states: nothing to the left of a replaced node is hashed again.
"""

from __future__ import annotations

from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.storage import read_documents, stored

FAN_OUT = 16
#: Levels of a tree that are folded in one task, and the leaves below one node of the highest of them.
INNER_LEVELS = 3
BLOCK = FAN_OUT**INNER_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Bits of ``monotonically_increasing_id`` that count rows within a partition.
ROW_BITS = 33


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def in_order(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Store ``rows`` with their place ``idx`` (from 0, without gaps) in each ``tree``, and the tree's ``last`` place.

    Ranges of the sorted rows are numbered in parallel; their sizes, summed per tree, give each range's first number.
    """
    sorted_rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = stored(sorted_rows.withColumn("place", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("place", ROW_BITS)
    ranges = placed.groupBy(tree, part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    parts = F.array_sort(F.collect_list(F.struct("part", "first", "rows")))
    before = F.aggregate(F.slice("parts", 1, F.col("pos")), F.lit(0).cast("long"), lambda n, p: n + p["rows"])
    starts = (ranges.groupBy(tree).agg(parts.alias("parts"), (F.sum("rows") - 1).alias("last"))
              .select(tree, "last", "parts", F.posexplode("parts").alias("pos", "range"))
              .select(tree, "last", F.col("range.part").alias("part"), (before - F.col("range.first")).alias("shift")))
    return (placed.withColumn("part", part).join(starts, [tree, "part"])
            .withColumn("idx", F.col("place") + F.col("shift")).drop("place", "part", "shift"))


def parents(digests: Column) -> Column:
    """Digests of the next level: every 16 neighbours, and what is left at the end, have one parent."""
    firsts = F.sequence(F.lit(1), F.size(digests), F.lit(FAN_OUT))
    return F.transform(firsts, lambda first: F.sha2(F.array_join(F.slice(digests, first, FAN_OUT), ""), 256))


def climb(nodes: DataFrame) -> DataFrame:
    """Build the trees over ``nodes(tree, idx, last, digest)`` level by level.

    Returns ``tree, idx, root, steps``: for every node the way to its root, each step being the node's ``slot`` among
    the digests ``run`` below one parent.
    """
    run = "struct<slot: int, run: array<string>>"
    ways = nodes.select("tree", "idx", F.col("idx").alias("at"), "digest", F.array().cast(f"array<{run}>").alias("steps"))
    level = nodes.select("tree", F.col("idx").alias("at"), "last", "digest")
    while not level.filter("last > 0").isEmpty():
        runs = F.array_sort(F.collect_list(F.struct("at", "digest")))
        level = stored(
            level.filter("last > 0").groupBy("tree", F.expr(f"at DIV {FAN_OUT}").alias("at"))
            .agg(F.first(F.expr(f"last DIV {FAN_OUT}")).alias("last"), F.transform(runs, lambda n: n["digest"]).alias("run"))
            .withColumn("digest", F.sha2(F.array_join("run", ""), 256)), "manifest")
        above = level.select("tree", F.col("at").alias("up"), "run", F.col("digest").alias("higher"))
        step = F.struct(F.pmod("at", F.lit(FAN_OUT)).cast("int").alias("slot"), "run")
        ways = stored(
            ways.withColumn("up", F.expr(f"at DIV {FAN_OUT}")).join(above, ["tree", "up"], "left").select(
                "tree", "idx", F.col("up").alias("at"), F.coalesce("higher", "digest").alias("digest"),
                F.when(F.col("run").isNull(), F.col("steps")).otherwise(F.array_append("steps", step)).alias("steps")),
            "manifest")
    return ways.select("tree", "idx", F.col("digest").alias("root"), "steps")


class Folding:
    """The leaves below one node, each replaced on its own, on their way to the root."""

    def __init__(self, replacements: list[str]):
        self.folded = [r.encode() for r in replacements]
        self.proofs = [sha256() for _ in replacements]

    def rise(self, run: list[bytes], leaves_of: list[range]) -> bytes:
        """Fold the leaves below each node of ``run`` into the parent; return the parent's own digest."""
        parent, states = sha256(), []
        for child in run:
            states.append(parent.copy())
            parent.update(child)
        for slot, leaves in enumerate(leaves_of):
            right = b"".join(run[slot + 1:])
            siblings = b"".join(run[:slot]) + right
            for leaf in leaves:
                state = states[slot].copy()
                state.update(self.folded[leaf] + right)
                self.folded[leaf] = state.hexdigest().encode()
                self.proofs[leaf].update(siblings)
        return parent.hexdigest().encode()


def fold(leaves: list[str], replacements: list[str], whole: bool, steps: list[dict]) -> Folding:
    """Fold each leaf's replacement into the root, with all other leaves as they are.

    The leaves lie below one node, ``INNER_LEVELS`` high if the tree goes on (``whole``); ``steps`` lead on from there.
    """
    found, nodes, below = Folding(replacements), [leaf.encode() for leaf in leaves], 1
    for _ in range(INNER_LEVELS):
        if len(nodes) == 1 and not whole:
            break
        spans = [range(i * below, min((i + 1) * below, len(leaves))) for i in range(len(nodes))]
        nodes = [found.rise(nodes[i:i + FAN_OUT], spans[i:i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
        below *= FAN_OUT
    for step in steps:
        everything = [range(0)] * len(step["run"])
        everything[step["slot"]] = range(len(leaves))
        found.rise([digest.encode() for digest in step["run"]], everything)
    return found


def merkle_manifest(docs: DataFrame, changed: dict[str, Column] | None = None, id_col: str = "doc_id",
                    group_col: str = "source", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Return one row per row of ``docs``: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    A leaf is the digest of ``fields``.  Leaves of one ``group_col`` value ascend by id and form a tree that ends in
    ``subroot``; subroots, ordered by group, form the tree that ends in ``root``.  ``proof_sha256`` digests the siblings
    on the way from leaf to root.  ``folded_root`` is the root after replacing this row alone by its ``changed`` values
    (new columns by field name, made from those of ``docs``); ``verified`` tells whether it equals ``root``.

    A null group is a group of its own and the first; a null id comes first in its group; rows of equal id are ordered
    by leaf.  A tree of one leaf ends in it.  Repeated rows are leaves of their own.  An empty table gives an empty result.
    """
    now = [docs[f] for f in fields]
    then = [(changed or {}).get(f, docs[f]) for f in fields]
    group = docs[group_col].cast("string")
    leaves = docs.select(
        docs[id_col].alias("doc_id"), F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        leaf_digest(now).alias("leaf"), (leaf_digest(then) if changed else F.lit(None).cast("string")).alias("replacement"))
    kind = leaves.schema["doc_id"].dataType.simpleString()
    placed = in_order(leaves, "tree", ["doc_id", "leaf", "replacement"])
    placed = stored(placed.withColumn("block", F.expr(f"idx DIV {BLOCK}")), "manifest")

    digests = F.transform(F.array_sort(F.collect_list(F.struct("idx", "leaf"))), lambda n: n["leaf"])
    blocks = placed.groupBy("tree", "block").agg(F.first("last").alias("last"), digests.alias("nodes"))
    for _ in range(INNER_LEVELS):
        higher = (F.size("nodes") > 1) | (F.col("last") >= BLOCK)
        blocks = blocks.withColumn("nodes", F.when(higher, parents(F.col("nodes"))).otherwise(F.col("nodes")))
    groups = climb(stored(blocks.select("tree", F.col("block").alias("idx"), F.expr(f"last DIV {BLOCK}").alias("last"),
                                        F.element_at("nodes", 1).alias("digest")), "manifest"))
    subroots = groups.filter("idx = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                               F.col("root").alias("digest"))
    numbered = in_order(subroots, "tree", ["group"])
    top = numbered.join(climb(numbered), ["tree", "idx"]).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("top_steps"))
    ways = stored(groups.select("tree", F.col("idx").alias("block"), "steps").join(top, "tree").select(
        "tree", "block", "subroot", "root", F.concat("steps", "top_steps").alias("steps")), "manifest")

    def fold_block(rows: pa.Table, way: pa.Table) -> pa.Table:
        rows, way = rows.sort_by("idx"), way.to_pylist()[0]
        leaves = rows["leaf"].to_pylist()
        replacements = [new or old for new, old in zip(rows["replacement"].to_pylist(), leaves)]
        found = fold(leaves, replacements, rows["last"][0].as_py() >= BLOCK, way["steps"])
        folded, root, n = [f.decode() for f in found.folded], way["root"], len(leaves)
        return pa.table({
            "doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": pa.array([way["subroot"]] * n, pa.string()),
            "root": pa.array([root] * n, pa.string()), "proof_sha256": [p.hexdigest() for p in found.proofs],
            "folded_root": folded, "verified": [f == root for f in folded]})

    return placed.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInArrow(
        fold_block, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                    "verified boolean")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in the manifest, and whether it shows if the text of every fifth loses its capitals."""
    docs = read_documents(spark, tables)
    hit = F.crc32(docs["doc_id"].cast("string")) % 5 == 0
    lowered = F.when(hit, F.translate(docs["text"], ascii_uppercase, ascii_lowercase)).otherwise(docs["text"])
    return merkle_manifest(docs, {"text": lowered})
