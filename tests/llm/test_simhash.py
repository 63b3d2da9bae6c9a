import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    find_components,
    read_sample_rows,
    min_group_id,
)
from tests.support import assert_same_rows
from waypost.llm import queries, simhash
from waypost.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    with_hamming_leader,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def brute_force(rows, radius=4):
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, unsigned fingerprint)`` row by comparing all pairs."""
    edges = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (rows[a][1] ^ rows[b][1]).bit_count() <= radius
    )
    return [
        (*row, min_group_id(rows, component))
        for row, component in zip(rows, find_components(len(rows), edges))
    ]


@pytest.mark.parametrize("radius", [0, 4])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)
    monkeypatch.setattr(simhash, "ROWS_PER_POOL", 500)
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.choice([0, 4, 4, 5]))
        )
    fingerprints += [
        flip_random_bits(fingerprints[2], rng.randint(1, 6)) for _ in range(350)
    ]
    rows = list(zip(rng.sample(range(5000), len(fingerprints)), fingerprints))
    df = spark.createDataFrame(
        [(doc_id, to_signed_int64(fingerprint)) for doc_id, fingerprint in rows],
        "doc_id LONG, fingerprint LONG",
    )
    grouped_df = with_hamming_leader(df, radius, F.col("doc_id")).select(
        "doc_id", "leader"
    )
    assert_same_rows(
        grouped_df,
        [(doc_id, leader) for doc_id, _, leader in brute_force(rows, radius)],
    )


def test_edge_case_rows(spark):
    expected = brute_force(
        [(doc_id, reference_simhash(text)) for doc_id, text in EDGE_CASE_ROWS]
    )
    assert_same_rows(
        group_near_duplicates(documents(spark, EDGE_CASE_ROWS)),
        [
            (doc_id, to_signed_int64(fingerprint), component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    original_text, other_text, null_id_text = (
        generate_text(seed, 3000) for seed in range(3)
    )
    expected = [
        (2, original_text + " postscript"),
        (5, other_text),
        (7, None),
        (None, null_id_text),
    ]
    rows = [
        *expected,
        (3, original_text),
        (None, original_text),
        expected[0],
        (6, other_text),
        (8, " "),
        expected[-1],
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = brute_force(
        [
            (doc_id, reference_simhash(text))
            for doc_id, text in read_sample_rows(sample_dir)
        ]
    )
    assert_same_rows(
        queries.simhash_groups(spark, sample_dir),
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )
