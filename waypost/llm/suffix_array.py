"""Distributed suffix array and LCP array construction over integer sequences, used to find repeated substrings.

Input rows contain ``DOCUMENT_KEY_COLUMNS``, a ``position`` and a ``symbol``. Positions may have gaps: a
*stretch* is a maximal range of consecutive positions, and each suffix ends at the end of its stretch. No step
groups more than one document or one block of the array in a task.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.llm.documents import DOCUMENT_KEY_COLUMNS
from waypost.runtime.checkpoints import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_aggregate,
)
from waypost.runtime.skew import lookup_join

SUFFIXES_PER_BLOCK = 1 << 12
BLOCKS_PER_MERGE = 1 << 10
_PLACE = [*DOCUMENT_KEY_COLUMNS, "position"]
_PREVIOUS_PLACE = [f"previous_{name}" for name in _PLACE]
# ``monotonically_increasing_id`` stores the partition id above these low-order bits.
_ROW_BITS = 33


def _with_monotonic_id(
    rows: DataFrame, sort_columns: list[str], name: str
) -> DataFrame:
    """Add non-consecutive ids that increase with ``sort_columns``. They are stable only once checkpointed."""
    return rows.orderBy(*sort_columns).withColumn(name, F.monotonically_increasing_id())


def _rank_prefixes(symbols: DataFrame) -> DataFrame:
    """Compute each suffix's ``length`` and the ``ranks`` of its first 1, 2, 4, ... symbols by prefix doubling.

    A prefix is ranked by the pair of ranks of its two halves (Manber and Myers, "Suffix Arrays", 1993).
    A stretch leaves the loop once the prefixes cover it, so later iterations process only the few long stretches.
    """
    document_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("position")
    stretch_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "stretch")

    def with_next_rank(rows: DataFrame, prefix_length: int) -> DataFrame:
        next_rank = F.lead("rank", prefix_length).over(document_window)
        return rows.withColumn(
            "next", F.when(F.col("length") > prefix_length, next_rank).otherwise(-1)
        )

    suffixes = symbols.withColumn(
        "stretch", F.col("position") - F.row_number().over(document_window)
    ).select(
        *_PLACE,
        (F.max("position").over(stretch_window) - F.col("position") + 1).alias(
            "length"
        ),
        F.count("*").over(stretch_window).alias("stretch_length"),
        F.col("symbol").alias("rank"),
        F.array("symbol").alias("ranks"),
    )
    prefix_length, finished = 1, []
    active, stats = checkpoint_and_aggregate(
        with_next_rank(suffixes, prefix_length), longest=F.max("length")
    )
    while prefix_length < (stats["longest"] or 0):
        finished.append(active.filter(F.col("stretch_length") <= prefix_length))
        active = active.filter(F.col("stretch_length") > prefix_length)
        rank_pair = ["rank", "next"]
        doubled = lookup_join(
            active,
            _with_monotonic_id(
                active.select(*rank_pair).distinct(), rank_pair, "doubled"
            ),
            rank_pair,
        )
        ranks = F.when(
            F.col("length") > prefix_length, F.array_append("ranks", F.col("doubled"))
        ).otherwise(F.col("ranks"))
        prefix_length *= 2
        doubled = doubled.withColumns({"ranks": ranks, "rank": F.col("doubled")}).drop(
            "doubled"
        )
        active = checkpoint(with_next_rank(doubled, prefix_length))
    return reduce(DataFrame.unionByName, finished, active).select(
        *_PLACE, "length", "ranks"
    )


def _sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Give suffixes a consecutive 0-based ``index`` in lexicographic order, breaking ties by document and position."""
    ordered = checkpoint(
        _with_monotonic_id(_rank_prefixes(symbols), ["ranks", *_PLACE], "index")
    )
    ordered = ordered.withColumn("partition", F.shiftright("index", _ROW_BITS))
    partition_sizes = (
        ordered.groupBy("partition").count().toArrow().sort_by("partition")
    )
    partitions, counts = (column.to_numpy() for column in partition_sizes.columns)
    gaps = pa.table(
        {
            "partition": partitions,
            "gap": (partitions << _ROW_BITS) - (counts.cumsum() - counts),
        }
    )
    joined = ordered.join(
        F.broadcast(symbols.sparkSession.createDataFrame(gaps)), "partition"
    )
    return joined.withColumn("index", F.col("index") - F.col("gap")).drop(
        "partition", "gap"
    )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Build the suffix array and LCP array, returning ``index, doc, variant, position, lcp``.

    ``lcp`` is the length of the longest common prefix with the preceding suffix in sorted order. Comparing the
    ranks of adjacent suffixes gives the largest power of two within that length. The remainder is found by
    comparing the ranks of successively shorter prefixes just past the known match. Symbols must be non-negative.
    """
    suffixes = _sort_suffixes(symbols)
    previous = suffixes.toDF(*(f"previous_{name}" for name in suffixes.columns))
    rank_matches = F.zip_with(
        "ranks",
        "previous_ranks",
        lambda rank, previous_rank: rank.eqNullSafe(previous_rank),
    )
    n_matching = F.zeroifnull(
        F.array_position(F.array_append(rank_matches, False), False) - 1
    )
    min_length = F.least("length", "previous_length")
    lcp = F.least(F.pow(F.lit(2), n_matching - 1).cast("int"), min_length)
    adjacent_pairs = suffixes.join(
        previous, F.col("index") == F.col("previous_index") + 1, "left"
    ).select(
        "index",
        *_PLACE,
        *_PREVIOUS_PLACE,
        lcp.alias("lcp"),
        ((lcp > 1) & (lcp < min_length)).alias("may_grow"),
    )
    adjacent_pairs, stats = checkpoint_and_aggregate(
        adjacent_pairs, longest=F.max(F.when(F.col("may_grow"), F.col("lcp")))
    )

    extendable = adjacent_pairs.filter("may_grow")
    for level in reversed(range((stats["longest"] or 0).bit_length() - 1)):
        ranks = suffixes.filter(F.col("length") >= 1 << level).select(
            *_PLACE, F.col("ranks")[level]
        )
        for (*key, position), rank_column in (_PLACE, "ours"), (
            _PREVIOUS_PLACE,
            "theirs",
        ):
            extendable = extendable.withColumn("behind", F.col(position) + F.col("lcp"))
            extendable = extendable.join(
                ranks.toDF(*key, "behind", rank_column), [*key, "behind"], "left"
            )
        increment = F.when(F.col("ours") == F.col("theirs"), 1 << level).otherwise(0)
        extendable = extendable.withColumn("lcp", F.col("lcp") + increment).select(
            *adjacent_pairs.columns
        )
    return (
        adjacent_pairs.filter("NOT may_grow")
        .union(extendable)
        .select("index", *_PLACE, "lcp")
    )


def _longest_previous_factors(positions: list[int], lcps: list[int]) -> list[int]:
    """For each suffix in a block, return the depth of its deepest LCP interval that contains an earlier position.

    Uses a single pass with a stack (Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time", 2008).
    """
    depths, stack = [0] * len(positions), []
    for row, (position, lcp) in enumerate(zip(positions, lcps)):
        while stack and positions[stack[-1]] > position:
            top = stack.pop()
            depths[top], lcp = max(depths[top], lcp), min(depths[top], lcp)
        depths[row] = lcp if stack else 0
        stack.append(row)
    return depths


def _earliest_at_each_depth(depths: np.ndarray, positions: np.ndarray) -> np.ndarray:
    order = np.lexsort((positions, depths))
    return order[np.unique(depths[order], return_index=True)[1]]


def _scan_block(block: pa.Table) -> pa.Table:
    """Add each suffix's repeat ``length``, keeping ``lcp`` only for suffixes that must be compared across blocks.

    These are the earliest suffix of each LCP interval that touches a block boundary, plus the block's last suffix.
    """
    block = block.select(["index", *_PLACE, "lcp"]).sort_by("index")
    lcps = block["lcp"].to_numpy()
    position_ranks = np.lexsort(
        [block[name].to_numpy() for name in reversed(_PLACE)]
    ).argsort()
    lengths = np.array(
        _longest_previous_factors(position_ranks.tolist(), lcps.tolist()), np.int32
    )

    is_open = np.zeros(len(lcps), bool)
    is_open[_earliest_at_each_depth(np.minimum.accumulate(lcps), position_ranks)] = True
    is_open[
        _earliest_at_each_depth(
            np.minimum.accumulate(lcps[:0:-1])[::-1], position_ranks[:-1]
        )
    ] = True
    is_open[-1] = True
    open_lcps = np.zeros_like(lcps)
    open_lcps[is_open] = np.minimum.reduceat(
        lcps, np.r_[0, np.flatnonzero(is_open)[:-1] + 1]
    )
    block = block.drop_columns("lcp").append_column(
        "lcp", pa.array(open_lcps, mask=~is_open)
    )
    return block.append_column("length", [lengths]).filter(is_open | (lengths > 0))


def find_earlier_repeats(symbols: DataFrame) -> DataFrame:
    """Return ``doc, variant, position, length`` for each maximal substring that also starts earlier in the corpus.

    Blocks of the suffix array are scanned independently. Suffixes carried over from open LCP intervals are
    rescanned in progressively larger blocks, so even an interval holding a third of all suffixes is spread
    across many tasks.
    """
    suffixes, n_suffixes = checkpoint_and_count(build_suffix_array(symbols))
    schema = "index LONG, doc LONG, variant LONG, position INT, lcp INT, length INT"
    block_size, scans = SUFFIXES_PER_BLOCK, []
    while True:
        blocks = suffixes.groupBy(F.expr(f"index DIV {block_size}"))
        scans.append(checkpoint(blocks.applyInArrow(_scan_block, schema)))
        if block_size >= n_suffixes:
            break
        suffixes = scans[-1].filter(F.col("lcp").isNotNull())
        block_size = block_size * BLOCKS_PER_MERGE

    end = F.col("position") + F.col("length")
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS)
        .orderBy("position", F.desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    repeats = (
        reduce(DataFrame.union, scans)
        .filter(F.col("length") > 0)
        .withColumn("covered", F.max(end).over(preceding_window))
    )
    return repeats.filter(end > F.zeroifnull("covered")).select(*_PLACE, "length")
