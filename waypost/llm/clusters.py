"""Cluster near-duplicates into connected components from the edges found within tasks."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.operators.graph.components import with_components
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import lookup_join


class UnionFind:
    """Union-find over the rows of one task, so that a clique is emitted as one edge per row instead of all pairs."""

    def __init__(self, n_rows: int):
        self.roots = np.arange(n_rows)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_leader(
    df: DataFrame, node_column: str, edges: DataFrame, rank: Column
) -> DataFrame:
    """Add ``leader``: the minimum ``rank`` in the connected component of each row's ``node_column``.

    ``edges`` has the columns ``src`` and ``dst``. A row with a null node is its own leader.
    """
    df = checkpoint(with_components(df, node_column, edges))
    components = df.groupBy("component").agg(
        F.min(rank).alias("leader"), F.count("*").alias("n_rows")
    )
    joined = lookup_join(
        df, components.filter(F.col("n_rows") > 1).drop("n_rows"), ["component"], "left"
    )
    return joined.withColumn("leader", F.coalesce("leader", rank)).drop("component")
