"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (two long columns).

    A component is named by its smallest node, which has no row of its own. Alternating large-star and small-star steps
    hang every node under ever smaller neighbours until each component is one star; each step
    is a minimum per node joined back to the edges. Neighbours of a node pass through that join one
    by one, and Spark splits a node with very many of them over several tasks.
    """
    a, b = edges.columns
    stars = saved(edges.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    state = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return stars
        state = seen
        both = stars.union(stars.select("component", "node"))
        low = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (both.join(low, "node").where("component > node")
                 .select(F.col("component").alias("node"), F.col("low").alias("component")))
        low = large.groupBy("node").agg(F.min("component").alias("low"))
        small = (large.join(low, "node").where("component != low")
                 .select(F.col("component").alias("node"), F.col("low").alias("component")))
        stars = saved(small.union(low).distinct())
