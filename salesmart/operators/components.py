"""Connected components of a graph given by its links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import written


def _centred(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node on its smallest one.

    ``links`` has pairs a > b. With ``both_ways`` a node's larger neighbours
    move to the smallest of all its neighbours; without, a node and its
    smaller neighbours do. Only minima are grouped, so a node with very many
    links is no burden to one task.
    """
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = seen.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is its component's smallest node.

    The links are replaced in turn by shorter ones until they no longer
    change; then each node hangs on its root. The number of turns grows with
    the logarithm of the graph's size.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "links")
    before = None
    while True:
        links = written(_centred(_centred(links, True), False), "links")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
