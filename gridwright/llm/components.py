"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwright.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """df written to the shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _star(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest node among them and itself.

    With all_neighbours (the large star) a node hands on its larger neighbours; otherwise (the
    small star) its smaller ones and itself.
    """
    seen = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if all_neighbours:
        seen = seen.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = seen.groupBy("node").agg(F.min("other").alias("low"))
    low = F.least("node", "low")
    joined = seen.join(least, "node")
    moved = joined.where(F.col("other") > F.col("node")) if all_neighbours else joined
    out = moved.select(F.col("other").alias("a"), low.alias("b"))
    if not all_neighbours:
        out = out.unionByName(least.select(F.col("node").alias("a"), low.alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b): root is the smallest node reachable.

    Each round is a grouped minimum and a join, so no component is ever held in one task; the
    number of rounds grows with the logarithm of the longest path.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        links = stored(_star(_star(links, True), False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
