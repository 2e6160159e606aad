"""Groups of rows connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.stage_tables import keep


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``): the smallest id that links lead to.

    Each round points the larger neighbours of every id at its smallest neighbour, then the smaller ones,
    until all links point straight at their component's smallest id. The rounds grow with the logarithm
    of the longest chain; ids with very many links are aggregated before the shuffle.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = keep(links, "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least).distinct())
