"""Connected components of a graph of any size, with the two-star method.

Every round hangs the larger neighbours of a node, then the smaller ones, below the
smallest neighbour (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014). Rounds grow with the logarithm of the longest path. Only tables of links move;
nothing is gathered per component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("parent", "node"))
    smallest = both.groupBy("node").agg(F.min(F.least("node", "parent")).alias("smallest"))
    return (
        both.filter(F.col("parent") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("parent").alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("parent").alias("smallest"))
    moved = links.join(smallest, "node").select(F.col("parent").alias("node"), F.col("smallest").alias("parent"))
    return moved.filter(F.col("node") != F.col("parent")).union(smallest).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links``.

    ``links`` has two columns of one orderable type; direction, repeated links, links
    from a node to itself and nulls don't matter. Nodes without links to others are
    not in the result.
    """
    first, second = (F.col(f"`{c}`") for c in links.columns)
    links = stored(
        links.filter(first != second)
        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("parent"))
        .distinct()
    )
    state = None
    while True:
        row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return links.select("node", F.col("parent").alias("component"))
        state = tuple(row)
        links = stored(_small_star(_large_star(links)))
