"""Connected components of a large graph by random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); ids are numbers.

    ``component`` is the smallest node reachable.  In each round every node
    joins the neighbour, or itself, that comes first in a random order, and the
    graph shrinks to the nodes that were joined: by a constant factor on
    average, whatever its shape.  All tables stay distributed, and each round is
    stored, so losing an executor never undoes earlier rounds.
    """
    links = stored(edges.where("a != b").select("a", "b").distinct(), "links")
    leads, turn = [], 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda name: F.struct(F.xxhash64(F.lit(turn), F.col(name)).alias("rank"), F.col(name).alias("node"))
        lead = stored(both.groupBy("a").agg(F.min(F.least(order("a"), order("b")))["node"].alias("lead"))
                      .withColumnRenamed("a", "node"), "leads")
        leads.append(lead)
        moved = (links.join(lead.select(F.col("node").alias("a"), F.col("lead").alias("x")), "a")
                 .join(lead.select(F.col("node").alias("b"), F.col("lead").alias("y")), "b"))
        links = stored(moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    if not leads:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Follow the leads from the last round back to the first.
    found = leads[-1]
    for lead in reversed(leads[:-1]):
        later = found.select(F.col("node").alias("lead"), F.col("lead").alias("final"))
        found = lead.join(later, "lead", "left").select("node", F.coalesce("final", "lead").alias("lead"))
    found = stored(found, "found")
    smallest = found.groupBy("lead").agg(F.min("node").alias("component"))
    return found.join(smallest, "lead").select("node", "component")
