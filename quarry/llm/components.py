"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.store import written


def component_of(links: DataFrame) -> DataFrame:
    """node and component (the smallest node connected to it) for every node of ``links`` (a, b).

    Each round merges every node into its smallest neighbour, which at least halves the nodes
    that still have links, and keeps only the links between merged nodes. The merges are then
    chained. No component is ever held in one task.
    """
    merges = []
    links = written(links.where("a != b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
        merges.append(written(merged, "merges"))
        side = lambda name: merges[-1].select(F.col("node").alias(name), F.col("component").alias(f"{name}_to"))
        links = (
            links.join(side("a"), "a").join(side("b"), "b").where("a_to != b_to")
            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct()
        )
        links = written(links, "links")
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[0]
    for later in merges[1:]:
        step = later.select(F.col("node").alias("component"), F.col("component").alias("next"))
        found = found.join(step, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component")
        )
    return found
