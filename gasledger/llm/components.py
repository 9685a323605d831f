"""Connected components of graphs that do not fit in one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach: ``node``, ``component``.

    ``links`` has two columns of one type; their direction and repetitions do
    not matter, and rows with a NULL are ignored. Only nodes with a link to
    another node are returned.

    Two steps alternate until nothing changes, usually after two or three
    rounds: every node hands its larger neighbours to the smallest node it
    knows, then its smaller ones. Links end up pointing from each node straight
    to its component. Every step is written, so that the joins shuffle both
    sides and Spark can split a node that has most of the links.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"),
                         (F.col(a) != F.col(b)).alias("apart")).filter("apart").drop("apart")
    links, before = stage(links.distinct(), "components"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
        if (now := state.first()) == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stage(both.groupBy("u").agg(F.min("v").alias("low"))
                       .select("u", F.least("u", "low").alias("low")), "components")
        larger = stage(both.join(lowest, "u").filter("v > u")
                       .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(),
                       "components")
        lowest = stage(larger.groupBy("u").agg(F.min("v").alias("low")), "components")
        smaller = larger.join(lowest, "u").filter("v != low").select(
            F.col("v").alias("u"), F.col("low").alias("v"))
        links = stage(lowest.select("u", F.col("low").alias("v")).unionByName(smaller).distinct(),
                      "components")
