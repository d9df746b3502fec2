"""Connected components of link tables too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same nodes: each node to the smallest it can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every id in ``links``, a table of pairs a, b.

    Each round links all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, until every component is a star.  Tables of links
    only ever shrink, and no node's neighbours are gathered in one place.  Pairs
    with a null are ignored.
    """
    def checksum(table):
        return table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = stored(links.where("a != b").select(F.greatest("a", "b").cast("long").alias("a"),
                                                F.least("a", "b").cast("long").alias("b")).distinct(), "links")
    last, now = None, checksum(links)
    while now != last:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionAll(least.select("a", "least")).distinct(), "links")
        last, now = now, checksum(links)
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionAll(links.select("b", "b").distinct())
