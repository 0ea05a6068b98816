"""Balanced label propagation: shards of equal size that keep linked documents together.

Documents start group by group, the largest groups first, so that only groups at the border of two shards are cut.
Round by round, linked documents then ask to move to the shard where most of their neighbours are.  As many may enter a
shard as leave it; documents without links make room.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshelf.llm.storage import numbered, parts_of, read_documents, stored

SHARDS = 8
ROUNDS = 8
#: What documents without links ask for.
ANYWHERE = -1


def allowed_moves(wanted: dict[tuple[int, int], int], free: list[int]) -> dict[tuple[int, int], int]:
    """The most moves of linked documents, by (from, to), after which free documents can even out all shards."""
    moves = dict(wanted)
    changed = True
    while changed:
        changed = False
        for shard, room in enumerate(free):
            excess = (sum(n for (_, to), n in moves.items() if to == shard)
                      - sum(n for (start, _), n in moves.items() if start == shard) - room)
            for move in sorted(m for m in moves if m[1] == shard):
                if excess > 0 and moves[move]:
                    less = min(excess, moves[move])
                    moves[move] -= less
                    excess -= less
                    changed = True
    return moves


def evening_moves(moves: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """Moves of free documents, by (from, to), that give every shard its old size back."""
    gain = [sum(n for (_, to), n in moves.items() if to == s) - sum(n for (start, _), n in moves.items() if start == s)
            for s in range(shards)]
    evening = {}
    for start in range(shards):
        for to in range(shards):
            n = min(gain[start], -gain[to])
            if n > 0:
                evening[start, to] = n
                gain[start] -= n
                gain[to] += n
    return evening


def first_places(rows: DataFrame, keyed: DataFrame, shards: int) -> DataFrame:
    """``row, shard, linked``: all rows in order of their groups, cut into shards of equal size.

    A row's group is the least of its keys by hash.  Groups larger than a shard come first, rows without links last.
    Only groups that a border cuts, fewer than there are shards, and the rows without links are numbered row by row.
    """
    parts = parts_of(rows.sparkSession)
    labels = keyed.groupBy("row").agg(F.min(F.xxhash64("key")).alias("group"))
    labelled = stored(rows.select("row").join(labels, "row", "left"), "sharding")
    total = labelled.count()
    groups = labelled.groupBy("group").agg(F.count("*").alias("members")).withColumn(
        "part", F.when(F.col("group").isNull(), parts + 1).when(F.col("members") * shards > total, 0)
        .otherwise(F.pmod("group", F.lit(parts)) + 1))
    groups = stored(groups, "sharding")
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    starts = groups.groupBy("part").agg(F.sum("members").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(in_order), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("before") + F.coalesce(F.sum("members").over(within), F.lit(0))

    def shard(position: Column) -> Column:
        return F.floor(position * shards / max(total, 1)).cast("int")

    placed = stored(groups.join(starts, "part").select("group", "members", first.alias("first")).select(
        "group", "first", shard(F.col("first")).alias("shard"),
        (shard(F.col("first")) < shard(F.col("first") + F.col("members") - 1)).alias("cut")), "sharding")
    whole = labelled.join(placed.filter("NOT cut AND group IS NOT NULL"), "group").select("row", "shard")
    cut = F.broadcast(placed.filter("cut OR group IS NULL").select("group", "first"))  # as many rows as shards at most
    single = labelled.join(cut, labelled["group"].eqNullSafe(cut["group"])).select("row", "first")
    single = numbered(single, ["first"], F.pmod(F.xxhash64("row"), F.lit(parts)), [F.col("row")], "turn")
    every = whole.unionByName(single.select("row", shard(F.col("first") + F.col("turn")).alias("shard")))
    linked = labels.select("row", F.lit(True).alias("linked"))
    return every.join(linked, "row", "left")


def assign_shards(docs: DataFrame, links: Column, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to the rows of ``docs``.

    ``links`` is an array of keys; documents that share a key are neighbours.  Their votes are counted per key, so a key
    of many documents makes no pairs.  The numbers of documents of two shards differ by one at most.  A group that is
    larger than a shard fills some shards and is cut as seldom as the sizes allow.

    A null or empty array links nothing.  Rows may repeat: every row has a place of its own.  The driver sees only
    counts by pair of shards.  Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    spark, parts = docs.sparkSession, parts_of(docs.sparkSession)
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("doc"), links.alias("links"))
    rows = numbered(rows.withColumn("mix", F.xxhash64("doc")), [], F.pmod("mix", F.lit(parts)), [F.col("mix")], "row")
    rows = stored(rows.drop("mix"), "sharding")
    keyed = rows.select("row", F.explode(F.array_distinct("links")).alias("key")).filter("key IS NOT NULL")
    shared = keyed.groupBy("key").count().filter("count > 1").select("key")
    keyed = stored(keyed.join(shared, "key", "left_semi"), "sharding")
    places = stored(first_places(rows, keyed, shards), "sharding")
    full: set[int] = set()
    for _ in range(rounds):
        votes = keyed.join(places, "row").groupBy("key").agg(*[
            (F.count_if(F.col("shard") == s) + F.pmod(F.xxhash64("key", F.lit(s)), F.lit(1000)) / 10000).alias(f"v{s}")
            for s in range(shards)])  # members of a group break ties alike
        sums = keyed.join(votes, "key").groupBy("row").agg(
            F.min(F.xxhash64("key")).alias("group"), F.count("*").alias("keys"),
            F.array(*[F.sum(f"v{s}") for s in range(shards)]).alias("votes"))
        options = []
        for s in range(shards):
            here = F.col("shard") == s  # a document votes for its own place once, however many links it has
            value = F.get("votes", F.lit(s)) - F.when(here, F.col("keys") - 1).otherwise(0)
            options.append(F.when(F.lit(s not in full) | here, F.struct(value, F.lit(s).alias("to"))))
        asked = stored(places.join(sums, "row", "left").select(
            "row", "shard", "linked", F.coalesce("group", "row").alias("group"),
            F.when(F.col("linked"), F.greatest(*options).getField("to")).otherwise(ANYWHERE).alias("want")), "sharding")
        counts = {(r.shard, r.want): r["count"] for r in asked.groupBy("shard", "want").count().collect()}
        wanted = {move: n for move, n in counts.items() if move[1] not in (ANYWHERE, move[0])}
        moves = allowed_moves(wanted, [counts.get((s, ANYWHERE), 0) for s in range(shards)])
        if not any(moves.values()):
            if not wanted or full >= {to for _, to in wanted}:
                break
        refused = {to for (start, to), n in wanted.items() if moves[start, to] < n}
        full = refused if any(moves.values()) else full | refused  # a move can make room elsewhere
        ranges = [(start, to, 0, n, to) for (start, to), n in moves.items() if n]
        begin = dict.fromkeys(range(shards), 0)
        for (start, to), n in evening_moves(moves, shards).items():
            ranges.append((start, ANYWHERE, begin[start], begin[start] + n, to))
            begin[start] += n
        if not ranges:
            continue
        plan = F.broadcast(spark.createDataFrame(ranges, "shard int, want int, first long, last long, to int"))
        movable = numbered(
            asked.filter("want <> shard"), ["shard", "want"],
            F.pmod("group", F.lit(64)) * parts + F.pmod(F.xxhash64("row"), F.lit(parts)), [F.col("row")], "turn")
        chosen = movable.join(plan, ["shard", "want"]).filter("turn >= first AND turn < last").select("row", "to")
        places = stored(places.join(chosen, "row", "left").select(
            "row", F.coalesce("to", "shard").alias("shard"), "linked"), "sharding")
    placed = numbered(places.select("row", "shard"), ["shard"], F.pmod(F.xxhash64("row"), F.lit(parts)),
                      [F.col("row")], "slot")
    return rows.join(placed, "row").select("doc.*", "shard", "slot")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard, of eight with equal numbers of documents, which keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, tables).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return assign_shards(docs, F.array("text_hash")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "text_hash")
