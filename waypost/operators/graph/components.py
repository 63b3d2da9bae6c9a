"""Connected components by repeated contraction, in a number of passes logarithmic in their size.

In each pass every node draws a lot and merges into the connected node with the lowest lot that its
tasks can see. Direct neighbours alone would shrink the graph by a constant factor (Bögeholz, Brand
and Todor, "In-database connected component analysis", ICDE 2020); following all links within a
bounded chunk, as a combiner before the shuffle, shrinks it much faster.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.runtime.checkpoints import (
    checkpoint,
    checkpoint_and_count,
    release_checkpoints,
)
from waypost.runtime.shipping import register_pickle_by_value
from waypost.runtime.skew import Lookup, lookup_join

register_pickle_by_value(__name__)

_BATCHES_PER_CHUNK = 100


def _min_node_per_component(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """For nodes 0 to ``n_nodes``, the lowest node that the links connect each of them with."""
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _merge_within_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        links = pa.Table.from_batches(chunk)
        nodes, first, ends = np.unique(
            np.r_[links["src"], links["dst"]], return_index=True, return_inverse=True
        )
        lots = np.r_[links["src_lot"], links["dst_lot"]][first]
        by_lot = lots.argsort()
        parents = by_lot[
            _min_node_per_component(*by_lot.argsort()[ends].reshape(2, -1), len(nodes))
        ]
        yield pa.record_batch(
            {"node": nodes[by_lot], "parent": nodes[parents], "lot": lots[parents]}
        )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """``node, parent`` for every node with a link to another; connected nodes share their parent."""
    passes = []
    links, n_links = checkpoint_and_count(
        links.select("src", "dst").filter(F.col("src") != F.col("dst"))
    )
    while n_links:
        lots = {
            f"{end}_lot": F.xxhash64(F.lit(len(passes)), end) for end in ("src", "dst")
        }
        offers = links.withColumns(lots).mapInArrow(
            _merge_within_chunks, "node BIGINT, parent BIGINT, lot BIGINT"
        )
        parents = Lookup(
            offers.groupBy("node").agg(F.min_by("parent", "lot").alias("parent"))
        )
        passes.append(parents)
        superseded = links
        for end in ("src", "dst"):
            links = (
                parents.renamed(parent=end)
                .join_to(links.withColumnRenamed(end, "node"), ["node"])
                .drop("node")
            )
        links, n_links = checkpoint_and_count(
            links.filter(F.col("src") != F.col("dst")).distinct()
        )
        release_checkpoints(superseded)

    result = passes.pop().table if passes else links.toDF("node", "parent")
    for earlier in reversed(passes):
        merged_later = earlier.table.join(
            result.toDF("parent", "top"), "parent", "left"
        )
        result = merged_later.select(
            "node", F.coalesce("top", "parent").alias("parent")
        )
    return result


def with_components(rows: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add ``component``: a number shared by all rows whose BIGINT ``node`` the undirected ``links`` connect."""
    found = lookup_join(
        rows, _find_component_roots(links).toDF(node, "component"), [node], "left"
    )
    return found.withColumn("component", F.coalesce("component", node))


def label_components(
    rows: DataFrame, id_column: str, name: str, size: str
) -> DataFrame:
    """Each id with the smallest id of its ``component`` as ``name``, and the number of its rows as ``size``."""
    rows = checkpoint(rows.select(id_column, "component"))
    summary = rows.groupBy("component").agg(
        F.min(id_column).alias(name), F.count("*").alias(size)
    )
    return lookup_join(rows, summary, ["component"]).drop("component")
