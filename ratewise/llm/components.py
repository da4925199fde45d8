"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at the smallest node it sees, then its smaller ones. Paths shrink
    geometrically, and links never outnumber those given. Each round is written
    to the shared folder, so its lineage stays short.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while True:
        # Larger neighbours: every (node, neighbour) pair in both directions.
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        outer = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        # Smaller neighbours: b < a holds in every row of outer.
        lower = outer.groupBy("a").agg(F.min("b").alias("least"))
        inner = (outer.join(lower, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        links = stored(inner, "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
