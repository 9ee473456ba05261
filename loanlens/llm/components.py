"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import stored


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links(a, b)``.

    The component is the smallest node that can be reached. Large-star and
    small-star steps alternate until nothing changes: each node's neighbours
    are hung onto its smallest neighbour, so chains fold up in a logarithmic
    number of rounds. Minima are combined before the shuffle, and a node with
    very many neighbours only meets one row in its join. Self-links and rows
    with a null end are ignored; no links give an empty result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a is not null and b is not null and a > b").distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        if not now[0]:
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Large star: neighbours above a node move to the smallest node around it.
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: neighbours below a node, and the node itself, move to the smallest.
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = moved.where("a > b").unionByName(low.select("a", F.col("low").alias("b"))).distinct()
        links = stored(links, "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
