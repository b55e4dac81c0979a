"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``; a component is named by its smallest id.

    Each turn ties every node's larger neighbours, then its smaller ones, to
    the smallest node next to it.  Edges only get fewer, and trees flatten to
    stars in a number of turns that grows with the logarithm of their size.
    Every turn is written below the session's checkpoint folder, so a lost
    executor costs no more than the turn at hand.  Self-links are kept as
    nodes of their own; links with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = ends.distinct().checkpoint()
    alone = stars.where("a = b").select(F.col("a").alias("id"))
    links, before = stars.where("a > b"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        pulled = links.join(least, "a").select("a", "b", "root")
        links = (
            pulled.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a > b").distinct().checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("id")).union(alone).distinct().join(found.select("id"), "id", "left_anti")
    return found.union(roots.select("id", F.col("id").alias("component")))
