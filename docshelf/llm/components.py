"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links(a, b)``; ``component`` is the smallest node reachable.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its smallest neighbour,
    then its smaller ones are.  A node's smallest neighbour comes from a partial aggregation, and links meet it in a
    join whose large partitions Spark splits, so a node with very many links is no single task.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .filter("a <> b").distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(lowest, "a")
        links = stored(joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(joined.select("a", F.col("low").alias("b"))).filter("a <> b").distinct(),
                       "components")
        rows, nodes = links.agg(F.count("*"), F.countDistinct("a")).first()
        if rows == nodes and links.join(links.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            break  # every node has one link, to a node that has none
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

