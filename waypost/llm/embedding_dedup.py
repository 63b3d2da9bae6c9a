"""Find near-duplicate embeddings with an exact metric range join.

On the unit sphere, a cosine threshold is equivalent to a Euclidean radius. Each vector's home cell is that of its
nearest pivot. It is replicated to another cell only if the triangle inequality allows a match there. Cells are then
joined independently (Das Sarma, He and Chaudhuri, "ClusterJoin", 2014), with large ones split into bounded tiles.
The choice of pivots affects only the partitioning, not the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.clusters import UnionFind, with_component_leader
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_aggregate
from waypost.runtime.skew import lookup_join

VECTORS_PER_PIVOT = 2048
VECTORS_PER_BLOCK = 4096
_MIN_PIVOTS, _MAX_PIVOTS = 32, 2048
_PIVOT_BYTES = 32 << 20
_ROWS_PER_PRODUCT = 256
# Tolerance added to distance bounds, so that rounding errors cannot exclude a match from a cell.
_SLACK = 1e-6


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each by a power of two so that squaring cannot overflow."""
    vectors = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_normalized_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_scaled_matrix(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _group_rows_by_space(spaces: pa.Array | pa.ChunkedArray) -> dict[str, list[int]]:
    rows_by_space = {}
    for row, space in enumerate(spaces.to_pylist()):
        rows_by_space.setdefault(space, []).append(row)
    return rows_by_space


def assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> list[list[int]]:
    """Return each unit vector's home cell, followed by the cells it is replicated to.

    A match with home cell j implies d(x, j) <= d(x, home) + 2 radius, and that x lies within the radius of the
    hyperplane bisecting the two pivots. Replication between two cells is one-way, so each pair is compared once.
    """
    distances = _distances(vectors, pivots)
    home_cells = distances.argmin(axis=1, keepdims=True)
    home_distances = distances.min(axis=1, keepdims=True)
    cells = np.arange(len(pivots))
    replica_masks = (
        (distances <= home_distances + 2 * radius + _SLACK)
        & (
            distances**2 - home_distances**2
            <= 2 * radius * _distances(pivots[home_cells.ravel()], pivots) + _SLACK
        )
        & np.where((cells + home_cells) % 2, cells > home_cells, cells < home_cells)
    )
    return [
        [home_cell, *cells[mask].tolist()]
        for home_cell, mask in zip(home_cells.ravel().tolist(), replica_masks)
    ]


def _sample_pivots(vectors: DataFrame, n_vectors: int, longest: int) -> Broadcast:
    """Sample and broadcast unit pivots by space, up to ``_PIVOT_BYTES``. A space with no pivots is a single cell."""
    n_pivots = min(
        max(n_vectors // VECTORS_PER_PIVOT, _MIN_PIVOTS),
        _MAX_PIVOTS,
        _PIVOT_BYTES // (8 * longest),
    )
    sample = (
        vectors.orderBy("digest").limit(n_pivots).select("space", "embedding").toArrow()
    )
    rows_by_space = _group_rows_by_space(sample["space"])
    pivots = {
        space: _to_normalized_matrix(sample["embedding"].take(rows))
        for space, rows in rows_by_space.items()
    }
    return vectors.sparkSession.sparkContext.broadcast(pivots)


def _cell_assignment_column(pivots: Broadcast, radius: float) -> Column:
    @F.arrow_udf("ARRAY<INT>")
    def assign(spaces: pa.Array, embeddings: pa.Array) -> pa.Array:
        cells = {}
        rows_by_space = _group_rows_by_space(spaces)
        for space in rows_by_space.keys() & pivots.value.keys():
            for start in range(0, len(rows_by_space[space]), _ROWS_PER_PRODUCT):
                batch_rows = rows_by_space[space][start : start + _ROWS_PER_PRODUCT]
                cells.update(
                    zip(
                        batch_rows,
                        assign_cells(
                            _to_normalized_matrix(embeddings.take(batch_rows)),
                            pivots.value[space],
                            radius,
                        ),
                    )
                )
        return pa.array(
            [cells.get(row, [0]) for row in range(len(spaces))], pa.list_(pa.int32())
        )

    return assign("space", "embedding")


def _replicate_to_tiles(vectors: DataFrame) -> DataFrame:
    """Replicate vectors to the tiles of their ``cells``. A tile pairs a home block with itself or a later block."""
    members = vectors.select(
        "space",
        "node",
        "n_copies",
        "embedding",
        F.posexplode("cells").alias("nth", "cell"),
    )
    is_home = F.col("nth") == 0
    block_counts = members.groupBy("space", "cell").agg(
        F.ceil(F.count_if(is_home) / VECTORS_PER_BLOCK).alias("n_home"),
        F.ceil(F.count_if(~is_home) / VECTORS_PER_BLOCK).alias("n_visiting"),
    )
    n_home_blocks = F.col("n_home")
    n_replica_blocks = F.col("n_visiting")
    block = F.col("block")
    node_hash = F.xxhash64("node")
    assigned_block = F.when(is_home, F.pmod(node_hash, n_home_blocks)).otherwise(
        n_home_blocks + F.pmod(node_hash, n_replica_blocks)
    )
    members = lookup_join(
        members, block_counts.filter(n_home_blocks > 0), ["space", "cell"]
    ).withColumn("block", assigned_block)
    n_tiles = n_home_blocks + F.when(is_home, n_replica_blocks).otherwise(0)
    return members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).select(
        "space",
        "cell",
        F.least(block, "other").alias("first"),
        F.greatest(block, "other").alias("second"),
        "block",
        "node",
        "n_copies",
        "embedding",
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = _to_scaled_matrix(tile["embedding"])
    blocks = tile["block"].to_numpy()
    squared_norms = (vectors * vectors).sum(axis=1)
    left_rows, right_rows = (
        np.flatnonzero(blocks == tile[name][0].as_py()) for name in ("first", "second")
    )
    right_matrix = vectors[right_rows].T
    for start in range(0, len(left_rows), _ROWS_PER_PRODUCT):
        batch_rows = left_rows[start : start + _ROWS_PER_PRODUCT]
        cosines = (
            vectors[batch_rows]
            @ right_matrix
            / np.sqrt(np.outer(squared_norms[batch_rows], squared_norms[right_rows]))
        )
        left, right = np.nonzero(cosines >= threshold)
        left, right = batch_rows[left], right_rows[right]
        is_unique_pair = (left < right) | (blocks[left] != blocks[right])
        yield left[is_unique_pair], right[is_unique_pair]


def _join_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return a row per tile and matched vector ``src``, with its ``n_links`` and component root ``dst`` in the tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.zeros(len(nodes), np.int64)
        union_find = UnionFind(len(nodes))
        for left, right in _find_similar_pairs(tile, threshold):
            np.add.at(n_links, np.r_[left, right], n_copies[np.r_[right, left]])
            union_find.link(left, right)
        return pa.table(
            {"src": nodes, "dst": nodes[union_find.roots], "n_links": n_links}
        ).filter(n_links > 0)

    return tiles.groupBy("space", "cell", "first", "second").applyInArrow(
        join_tile, "src LONG, dst LONG, n_links LONG"
    )


def _with_digest(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` (label and dimension) and a ``digest`` that is null for invalid rows."""
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    space = F.to_json(F.struct("label", F.size("embedding")))
    digest = F.when(
        is_valid, F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    )
    return embeddings.select(
        "vec_id", "embedding", space.alias("space"), digest.alias("digest")
    )


def group_similar_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Return ``vec_id, n_links, component_id`` for each row of ``vec_id, embedding, label``.

    Rows are linked if they have the same label and dimension and their double-precision cosine similarity is at
    least ``threshold``. ``n_links`` counts the other rows linked directly, and ``component_id`` is the smallest id
    in the connected component. Identical vectors are deduplicated before the join and weighted by their count,
    so their pairs are never materialized.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or non-finite
    element. Rows with a null or duplicate id are treated like any other, but a null id never identifies a component.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    hashed = checkpoint(_with_digest(embeddings))
    valid_vectors = hashed.filter(F.col("digest").isNotNull())
    deduplicated = valid_vectors.groupBy("digest", "space", "embedding").agg(
        F.count("*").alias("n_copies")
    )
    deduplicated, stats = checkpoint_and_aggregate(
        deduplicated, n_vectors=F.count("*"), longest=F.max(F.size("embedding"))
    )
    cells = _cell_assignment_column(
        _sample_pivots(deduplicated, stats["n_vectors"], stats["longest"] or 1),
        math.sqrt(2 - 2 * threshold),
    )
    deduplicated = checkpoint(
        deduplicated.withColumns(
            {"node": F.monotonically_increasing_id(), "cells": cells}
        )
    )

    edges = checkpoint(_join_tiles(_replicate_to_tiles(deduplicated), threshold))
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    n_links = F.zeroifnull("n_links") + F.col("n_copies") - 1
    nodes = deduplicated.join(degrees, "node", "left").select(
        "digest", "node", n_links.alias("n_links")
    )
    members = lookup_join(
        hashed.select("vec_id", "digest"), nodes, ["digest"], "left"
    ).drop("digest")
    return with_component_leader(members, "node", edges, F.col("vec_id")).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.col("leader").alias("component_id"),
    )
