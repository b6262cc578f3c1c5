"""Connected groups of linked items, inside one task and over a whole cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.materialize import materialize


class LocalGroups:
    """Groups of the items 0..n-1 of one task; each is named by its smallest item."""

    def __init__(self, n: int):
        self.name = np.arange(n)

    def link(self, item: int, others: np.ndarray) -> None:
        """Put an item and its links into one group."""
        names = np.unique(np.append(self.name[others], self.name[item]))
        if len(names) > 1:
            self.name[np.isin(self.name, names[1:])] = names[0]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Every grouped item with the item that names its group: a star for each group."""
        items = np.flatnonzero(self.name != np.arange(len(self.name)))
        return items, self.name[items]


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node above a smaller one has just that one and nothing above it."""
    roles = pairs.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("ups"), F.lit(0).alias("downs")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("ups"), F.lit(1).alias("downs")))))
    mixed = roles.groupBy("node").agg(F.sum("ups").alias("ups"), F.sum("downs").alias("downs")).where("ups > 1 or (ups > 0 and downs > 0)")
    return mixed.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge table (u, v); component is its smallest node.

    Alternates two steps until only stars are left: all larger neighbours of a node, then all
    smaller ones, are linked to its smallest neighbour instead. Both are joins with a minimum
    for each node, so a node with very many links is never gathered in one task. Each round's
    edges are written to shared storage.
    """
    pairs = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct(), "links")
    while not _are_stars(pairs):
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = materialize(large, "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        pairs = materialize(small.union(lowest.select("u", F.col("low").alias("v"))).distinct(), "links")
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(pairs.select("v", "v").distinct())
