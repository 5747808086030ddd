"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each node's
    neighbours are linked to the smallest of them, until every node hangs on its
    component's smallest node. Neighbourhoods are only reduced to a minimum and joined
    back, never gathered, so a hub costs no more than its links. The joins sort, as broadcasts
    would collect the nodes in the driver. Links with a null end, and links of a node to itself,
    count for nothing.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct())
        before = state
        both = pairs.union(pairs.select("b", "a"))
        large = both.join(smallest(both).hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = large.join(smallest(large).hint("merge"), "a").where("b != least").select("b", "least")
        pairs = stored(small.union(smallest(large)).toDF("a", "b").distinct(), "links")
