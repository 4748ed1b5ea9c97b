"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it is connected to.

    Each round, every component takes the smallest label among its neighbours
    and then its label's own label, so chains shorten by more than half a
    round. Only ids and labels move; each round's labels are a stored table.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = stored(
        both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels"
    )
    while True:
        offered = both.join(labels.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "component")
        lowest = offered.unionByName(labels).groupBy("id").agg(F.min("component").alias("component"))
        # What a neighbour offers to an id is offered to the id's former label too.
        passed = (
            labels.withColumnRenamed("component", "was")
            .join(lowest, "id")
            .select(F.col("was").alias("id"), "component")
        )
        hooked = lowest.unionByName(passed).groupBy("id").agg(F.min("component").alias("component"))
        parent = hooked.select(F.col("id").alias("component"), F.col("component").alias("up"))
        after = stored(
            hooked.join(parent, "component", "left").select("id", F.coalesce("up", "component").alias("component")),
            "labels",
        )
        changed = after.join(labels.withColumnRenamed("component", "was"), "id").filter("component <> was")
        if changed.isEmpty():
            return after
        labels = after
