"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node`` and
    ``root`` for each node of a link between different nodes; an empty table
    of links gives an empty result. Each round hooks every node to the
    smallest neighbour of its neighbourhood, so that long chains shorten by a
    factor per round. Neighbourhoods are only ever reduced to their minimum,
    never collected, and each round is stored, so a lost executor costs one
    round at most.
    """
    ordered = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a <> b").select(*ordered).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hooked = (both.join(smallest, "a").where("b > a and b <> low")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        below = hooked.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(
            hooked.join(below, "a").where("b <> low")
            .select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
            .union(below.select("a", "low")).distinct(), "links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
