"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to a pivot is a lower bound on
their Hamming distance. Each fingerprint's distances to the pivots are precomputed. A pair is pruned if its
largest lower bound exceeds the radius, and the remaining candidates are verified by exact Hamming distance.

Pivots are unsuitable for partitioning because nearly all fingerprints are about 32 bits from any pivot. The
table is instead split into bounded-size cells such that every pair within the radius shares at least one cell.
"""

import math
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from waypost.llm.clusters import UnionFind, with_component_leader
from waypost.llm.documents import DOCUMENT_KEY_COLUMNS, document_key, join_decisions
from waypost.llm.words import chunk_udf
from waypost.runtime.checkpoints import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_aggregate,
)
from waypost.runtime.skew import Lookup

CELL_ROWS = 1024
ROWS_PER_POOL = 20_000
_SEED = 42
# Rows of the Walsh matrix. Any two differ in half of their bits, so no pivot is redundant.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(32)],
    np.uint64,
)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash fingerprint as a BIGINT.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeated shingles.
    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return chunk_udf(compute_fingerprints, "BIGINT")(text)


def _refine_masks(mask: Column, radius: int) -> Column:
    """Split the unmasked bits into ``radius + 1`` bands and return ``mask`` extended with each band.

    By the pigeonhole principle, any pair within the radius matches on at least one entire band.
    """
    bits = F.array(*(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)))
    unmasked_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(band: Column) -> Column:
        band_bits = F.filter(
            unmasked_bits, lambda _, index: index % (radius + 1) == band
        )
        return F.aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), extend_mask)


def _assign_cells_and_pools(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Assign fingerprints to cells and cells to pools, returning ``fingerprint, mask, pool``.

    A cell holds the fingerprints that are equal under a mask, and a pool is a hash bucket of cells. All
    fingerprints start in one cell, and oversized cells are split iteratively. This handles both a growing
    corpus and skew from large groups of near-duplicates.
    """
    cell_key = ["mask", "masked"]
    members = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    assignments = []
    n_pools = 0
    while True:
        members, n_members = checkpoint_and_count(members)
        members = members.withColumn(
            "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        cell_sizes = members.groupBy(*cell_key).count()
        oversized_cells = Lookup(
            cell_sizes.filter(
                (F.col("count") > CELL_ROWS) & (64 - F.bit_count("mask") > radius)
            ).select(*cell_key, _refine_masks(F.col("mask"), radius).alias("narrower"))
        )
        n_new_pools = max(math.ceil(n_members / ROWS_PER_POOL), 1)
        pool = n_pools + F.pmod(F.xxhash64(*cell_key), F.lit(n_new_pools))
        joined = oversized_cells.join_to(members, cell_key, "left")
        assignments.append(
            joined.filter(F.col("narrower").isNull()).select(
                "fingerprint", "mask", pool.alias("pool")
            )
        )
        if not oversized_cells.n_rows:
            return reduce(DataFrame.union, assignments)
        members = joined.select("fingerprint", F.explode("narrower").alias("mask"))
        n_pools = n_pools + n_new_pools


def find_links_in_pool(pool: pa.Table, radius: int) -> pa.Table:
    """Return ``src, dst`` edges from each non-root fingerprint in a pool to the root of its connected component.

    Candidate pairs come from sweeping each cell in order of distance to the first pivot. They are pruned using
    all pivot distances and then verified by exact Hamming distance.
    """
    fingerprints, masks = (
        pool[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
    )
    distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    cell_ids = np.unique(
        np.c_[masks, fingerprints & masks], axis=0, return_inverse=True
    )[1].ravel()
    sort_keys = cell_ids * 256 + distances[:, 0]
    order = sort_keys.argsort()
    fingerprints = fingerprints[order]
    distances = distances[order]
    sort_keys = sort_keys[order]

    rows = np.arange(len(sort_keys))
    union_find = UnionFind(len(sort_keys))
    window_sizes = np.searchsorted(sort_keys, sort_keys + radius, "right") - rows
    for step in range(1, window_sizes.max()):
        rows = rows[window_sizes[rows] > step]
        candidates = rows[
            np.abs(
                distances.take(rows, axis=0) - distances.take(rows + step, axis=0)
            ).max(axis=1)
            <= radius
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + step])
            <= radius
        ]
        union_find.link(matches, matches + step)
    src = fingerprints.view(np.int64)
    dst = fingerprints.view(np.int64)[union_find.roots]
    return pa.table({"src": src, "dst": dst}).filter(src != dst)


def with_hamming_leader(rows: DataFrame, radius: int, rank: Column) -> DataFrame:
    """Add a ``leader`` column with the minimum ``rank`` in each row's connected component.

    Two rows are linked if their ``fingerprint`` values differ in at most ``radius`` bits.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must lie between 0 and 63 bits")

    def find_links(pool: pa.Table) -> pa.Table:
        return find_links_in_pool(pool, radius)

    rows = checkpoint(rows)
    pools = _assign_cells_and_pools(
        rows.select("fingerprint").distinct(), radius
    ).groupBy("pool")
    return with_component_leader(
        rows, "fingerprint", pools.applyInArrow(find_links, "src LONG, dst LONG"), rank
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id, fingerprint, component_id`` for each row.

    Documents are linked if their ``simhash`` differs in at most ``radius`` bits, and no link is missed.
    ``component_id`` is the smallest id in the connected component. Null and empty texts have fingerprint 0 and
    are linked like any other. A row with a null id joins its component but does not determine its id.
    Duplicate rows are preserved.
    """
    fingerprinted = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    grouped = with_hamming_leader(fingerprinted, radius, F.col("doc_id"))
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each ``group_near_duplicates`` group.

    Exactly one row is kept per group, even if that row is itself duplicated.
    """
    key = F.struct(*DOCUMENT_KEY_COLUMNS)
    fingerprinted = documents.select(
        *document_key(), simhash("text", shingle_words).alias("fingerprint")
    )
    grouped = with_hamming_leader(fingerprinted, radius, key).groupBy(
        *DOCUMENT_KEY_COLUMNS, (F.col("leader") == key).alias("stays")
    )
    duplicate_keys, stats = checkpoint_and_aggregate(
        grouped.count().filter("NOT stays OR count > 1"), n_stay=F.count_if("stays")
    )
    joined = join_decisions(documents, duplicate_keys.drop("count"), "left")
    unique_leaders = joined.filter(F.col("stays").isNull()).select("row.*")
    if not stats["n_stay"]:
        return unique_leaders
    deduplicated_leaders = (
        joined.filter("stays")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unique_leaders.union(deduplicated_leaders.select("row.*"))
