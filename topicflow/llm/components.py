"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from topicflow.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, component (the smallest node it reaches) for every node of links (a, b).

    Each round maps every node to its smallest neighbour and merges nodes that meet there.
    At least half of the nodes of a component go in each round, and nothing is gathered
    in the driver or in one task.
    """
    links = stored(links.select("a", "b").where("a != b").distinct())
    names = None
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                            .select("node", F.least("node", "low").alias("to")))
        if names is None:
            names = step.select("node", F.col("to").alias("component"))
        else:
            names = names.join(step.select(F.col("node").alias("component"), "to"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        names = stored(names)
        links = stored(
            links.join(step.select(F.col("node").alias("a"), F.col("to").alias("a_to")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("b_to")), "b")
            .where("a_to != b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) if names is None else names
