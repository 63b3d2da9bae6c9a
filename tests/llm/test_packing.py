import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, ids_of, read_sample_rows
from tests.support import assert_same_rows
from waypost.llm import packing, queries
from waypost.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)


def expected_pieces(rows, max_length):
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 0], "<u4")
        ends = range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence id, asserting that each sequence is contiguous and within all capacity limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        lengths = np.array([piece.length for piece in sequence_pieces])
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *accumulate(lengths[:-1]),
        ]
        assert (
            [lengths.sum(), len(lengths), lengths @ lengths] <= capacity.limits
        ).all()
    return sequences


@given(
    st.lists(st.integers(1, 11), max_size=30),
    st.tuples(*[st.sampled_from([0.0, 0.25, 1.0])] * 3),
)
@settings(deadline=None)
def test_best_fit_selects_bin_with_smallest_weighted_residual(lengths, weights):
    capacity, bins, expected = SequenceCapacity(16, 4, 128, weights), [], []
    for length in lengths:
        loads = [
            np.array(
                [
                    sum(bin_items) + length,
                    len(bin_items) + 1,
                    sum(n * n for n in [*bin_items, length]),
                ]
            )
            for bin_items in bins
        ]
        residuals = [1 - load / capacity.limits for load in loads]
        _, best_bin = min(
            (
                (weights @ residual**2, n)
                for n, residual in enumerate(residuals)
                if residual.min() >= 0
            ),
            default=(0, len(bins)),
        )
        bins += [[]] * (best_bin == len(bins))
        expected.append((best_bin, sum(bins[best_bin])))
        bins[best_bin].append(length)
    assert list(zip(*pack_best_fit(np.array(lengths, int), capacity))) == expected


def test_weights_affect_bin_selection():
    lengths = np.array([8, 3, 2, 1, 1])
    assert pack_best_fit(lengths, SequenceCapacity(10, 4, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 0, 1, 1]
    assert pack_best_fit(
        np.array([8, 3, 3, 1]), SequenceCapacity(10, 4, weights=(0, 1, 0))
    )[0].tolist() == [0, 1, 1, 1]


def test_rejects_invalid_capacity_and_oversized_pieces():
    with pytest.raises(ValueError):
        SequenceCapacity(documents=0)
    with pytest.raises(ValueError):
        pack_best_fit(np.array([9]), SequenceCapacity(tokens=16, attention=64))


def test_edge_cases_round_trip_through_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_POOL", 500)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" + " a" * 98),
        (2, "a" + " a" * 99),
        *[(None, "copy")] * 900,
    ]
    capacity = SequenceCapacity(tokens=128, documents=5, attention=100**2)
    packed = pack_documents(documents(spark, rows), capacity)
    sequences = validate_and_group_sequences(packed.collect(), capacity)
    unpacked_pieces = [
        (
            *piece[:4],
            sequence.token_ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for sequence in assemble_sequences(packed).collect()
        for piece in sequences[sequence.sequence_id]
    ]
    assert_same_rows(unpacked_pieces, expected_pieces(rows, 100))
    n_pools = math.ceil(len(unpacked_pieces) / 500)
    pools_with_duplicates = {
        sequence_id % n_pools
        for sequence_id, pieces in sequences.items()
        if pieces[0].doc_id is None
    }
    assert len(pools_with_duplicates) == n_pools


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_query_packs_sample_with_minimal_padding(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(read_sample_rows(sample_dir), 2048)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert len(validate_and_group_sequences(pieces, SequenceCapacity())) <= math.ceil(
        1.003 * sum(piece.length for piece in pieces) / 2048
    )
