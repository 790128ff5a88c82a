"""Connected components of a link table, by repeated contraction towards the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is its smallest node.

    Each pass hangs a node's larger neighbours on its smallest one, then a node's smaller
    neighbours on the smallest of those.  The passes end when every node hangs directly on the
    smallest of its component.  Links to oneself and links with a null end are ignored.
    """
    links = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    links = stored(links.filter("low < high").distinct(), "links")
    before = None
    while True:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        both = both.unionByName(links.select(F.col("high").alias("node"), F.col("low").alias("other")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        upper = both.join(smallest, "node").filter("other > node").select("low", F.col("other").alias("high")).distinct()
        smallest = upper.groupBy("high").agg(F.min("low").alias("least"))
        lower = upper.join(smallest, "high")
        lower = lower.select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        links = stored(lower.filter("low < high").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
