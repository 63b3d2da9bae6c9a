"""Detect benchmark contamination in training documents using winnowing.

In each window of words, only the k-gram with the minimum hash is selected (Schleimer, Wilkerson and
Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Two texts that share a window select the
same k-gram from it, so joining on fingerprints finds every shared window using under a third of the k-grams.
Each fingerprint stores its surrounding words. Candidate matches are extended and verified against those words,
so hash collisions cannot cause false positives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.bloom import BloomFilter
from waypost.llm.documents import DOCUMENT_KEY_COLUMNS, document_key, join_decisions
from waypost.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    chunk_udf,
    hash_ngrams,
    is_within_one_text,
)
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_aggregate
from waypost.runtime.skew import Lookup, lookup_join

_WINNOWED_SCHEMA = (
    "STRUCT<n_words: BIGINT, "
    "fingerprints: ARRAY<STRUCT<width: INT, fingerprint: BIGINT, position: BIGINT, around: ARRAY<BINARY>>>>"
)


def winnow(
    word_hashes: np.ndarray, window_mask: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-grams, including ties, of each window in ``window_mask``.

    A window has ``width`` words, and a k-gram half as many, rounded up.
    """
    kgram_hashes = hash_ngrams(word_hashes, width - width // 2)
    shifted_slices = [
        slice(shift, shift + len(window_mask)) for shift in range(width // 2 + 1)
    ]
    min_hashes = kgram_hashes[shifted_slices[0]].copy()
    is_selected = np.zeros(len(kgram_hashes), bool)
    for shifted in shifted_slices[1:]:
        np.minimum(min_hashes, kgram_hashes[shifted], out=min_hashes)
    for shifted in shifted_slices:
        is_selected[shifted] |= (kgram_hashes[shifted] == min_hashes) & window_mask
    positions = np.flatnonzero(is_selected)
    return positions, kgram_hashes[positions]


def _build_fingerprint_structs(
    words: Words, selected_by_width: dict[int, tuple[np.ndarray, np.ndarray]]
) -> pa.StructArray:
    """Group ``winnow`` results by text, attaching to each k-gram the words of every window that could contain it."""
    struct_arrays, text_indices = [], []
    for width, (positions, hashes) in selected_by_width.items():
        text_index = np.searchsorted(words.offsets, positions, "right") - 1
        context_positions = positions[:, None] + np.arange(-(width // 2), width)
        is_out_of_bounds = (context_positions < words.offsets[text_index, None]) | (
            context_positions >= words.offsets[text_index + 1, None]
        )
        codes = pa.array(
            words.codes.take(context_positions.ravel(), mode="clip"),
            mask=is_out_of_bounds.ravel(),
        )
        list_offsets = (
            np.arange(len(positions) + 1, dtype=np.int32) * context_positions.shape[1]
        )
        fields = {
            "width": np.full(len(positions), width, np.int32),
            "fingerprint": hashes,
            "position": positions - words.offsets[text_index],
            "around": pa.ListArray.from_arrays(
                list_offsets, words.distinct.take(codes).cast(pa.binary())
            ),
        }
        struct_arrays.append(pa.record_batch(fields).to_struct_array())
        text_indices.append(text_index)
    text_indices = np.concatenate(text_indices)
    order = text_indices.argsort(kind="stable")
    list_offsets = np.searchsorted(
        text_indices[order], np.arange(len(words.offsets))
    ).astype(np.int32)
    fingerprints = pa.ListArray.from_arrays(
        list_offsets, pa.concat_arrays(struct_arrays).take(order)
    )
    return pa.record_batch(
        {"n_words": np.diff(words.offsets), "fingerprints": fingerprints}
    ).to_struct_array()


def _winnow_items(window: int, texts: pa.LargeBinaryArray) -> pa.StructArray:
    words = Words.split(texts, NOT_ALPHANUMERIC)
    hashes = words.hashes()
    text_indices = words.owners()
    widths = np.diff(words.offsets).clip(1, window)
    selected_by_width = {}
    for width in np.unique(widths).tolist():
        selected_by_width[width] = winnow(
            hashes,
            is_within_one_text(text_indices, width)
            & (widths[text_indices[width - 1 :]] == width),
            width,
        )
    return _build_fingerprint_structs(words, selected_by_width)


def _winnow_documents(
    widths: list[int], wanted: BloomFilter, texts: pa.LargeBinaryArray
) -> pa.StructArray:
    words = Words.split(texts, NOT_ALPHANUMERIC)
    hashes = words.hashes()
    text_indices = words.owners()
    selected_by_width = {}
    for width in widths:
        positions, fingerprints = winnow(
            hashes, is_within_one_text(text_indices, width), width
        )
        candidate_indices = wanted.positions_in(fingerprints)
        selected_by_width[width] = (
            positions[candidate_indices],
            fingerprints[candidate_indices],
        )
    return _build_fingerprint_structs(words, selected_by_width)


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Extend each candidate in both directions while the words match, and keep those that span a full window."""
    left_context_size = F.shiftright("width", 1)

    def count_leading_matches(flags: Column) -> Column:
        return F.array_position(F.array_append(flags, False), False) - 1

    match_flags = F.zip_with(
        "around",
        "item_around",
        lambda doc_word, item_word: (doc_word == item_word).eqNullSafe(True),
    )
    start = F.col("position") - count_leading_matches(
        F.reverse(F.slice("same", 1, left_context_size))
    )
    end = F.col("position") + count_leading_matches(
        F.slice("same", left_context_size + 1, F.col("width"))
    )
    spans = candidates.withColumn("same", match_flags).withColumns(
        {"start": start, "end": end}
    )
    return spans.filter(F.col("end") - F.col("start") >= F.col("width"))


def _positions_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into maximal half-open ``start, end`` ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions,
            lambda position, index: ~F.get(positions, index + step).eqNullSafe(
                position + step
            ),
        )

    def to_range(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return F.zip_with(find_boundaries(-1), find_boundaries(1), to_range)


def _find_shared_spans(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's word count, and the word spans that documents share with benchmark items."""
    if window < 1:
        raise ValueError("a window has at least one word")
    item_fingerprints = chunk_udf(partial(_winnow_items, window), _WINNOWED_SCHEMA)(
        "text"
    )["fingerprints"]
    items = (
        benchmark.select("item_id", F.inline(item_fingerprints))
        .drop("position")
        .distinct()
    )
    items, stats = checkpoint_and_aggregate(
        items.withColumnRenamed("around", "item_around"), widths=F.collect_set("width")
    )

    winnow_chunk = partial(
        _winnow_documents,
        list(stats["widths"]) or [window],
        BloomFilter(items, "fingerprint"),
    )
    fingerprinted = documents.select(
        "doc_id",
        *document_key(),
        chunk_udf(winnow_chunk, _WINNOWED_SCHEMA)("text").alias("winnowed")
    )
    fingerprinted = checkpoint(
        fingerprinted.select("doc_id", *DOCUMENT_KEY_COLUMNS, "winnowed.*")
    )
    candidates = Lookup(items).join_to(
        fingerprinted.select(*DOCUMENT_KEY_COLUMNS, F.inline("fingerprints")),
        ["width", "fingerprint"],
    )
    return fingerprinted.drop("fingerprints"), _extend_matches(candidates).select(
        *DOCUMENT_KEY_COLUMNS, "item_id", "start", "end"
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids`` per row, describing the words that match a benchmark window.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. A window is
    ``window`` consecutive words of a ``benchmark`` row's ``text``, or all of them if there are fewer. ``spans``
    holds the maximal zero-based ranges of matched words, and ``item_ids`` the sorted, distinct matching items.

    Null and empty texts have no words and no windows. An item with a null id still matches but is not listed.
    Each document is checked in full against its own text, even if its id is null or duplicated.
    """
    word_counts, spans = _find_shared_spans(documents, benchmark, window)
    ranges = F.collect_set(F.struct("start", "end"))
    positions = F.flatten(
        F.transform(ranges, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    matches = spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.array_distinct(positions)).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = F.coalesce("hit", F.array())
    return lookup_join(word_counts, matches, DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        _positions_to_ranges(hit_positions).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents, with all their columns, in which ``find_contamination`` finds no match."""
    _, spans = _find_shared_spans(documents, benchmark, window)
    return join_decisions(
        documents, spans.select(*DOCUMENT_KEY_COLUMNS).distinct(), "left_anti"
    ).select("row.*")
