"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.session import write_once


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for each node of the links.

    links: columns a and b of one orderable type. Each step links all neighbours of a node to the
    smallest of them, first the larger neighbours, then the smaller ones; the number of steps grows
    with the logarithm of the graph's size. No node's neighbours are gathered in one place.
    """
    edges = write_once(_downward(links.select("a", "b")), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = write_once(_downward(_to_smallest(both, both.where("b > a"))), "links")
        after = write_once(_downward(_to_smallest(step, step)), "links")
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the moved neighbours of each node, and the node itself, to its smallest neighbour."""
    smallest = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.unionByName(smallest.select("a", F.col("low").alias("b")))
