import math
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_query_matches_sql,
    find_components,
    min_group_id,
    table,
)
from tests.support import assert_same_rows
from waypost.llm import embedding_dedup, queries, queries_sql
from waypost.llm.embedding_dedup import assign_cells, group_similar_vectors

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def random_unit_vectors(rng, n_vectors):
    vectors = rng.normal(size=(n_vectors, 3))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(rows, threshold):
    unit_vectors = {
        row_index: np.array(vector) / math.hypot(*vector)
        for row_index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and any(vector)
        and np.isfinite(vector).all()
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    return [
        (row[0], degree, min_group_id(rows, group))
        for row, degree, group in zip(rows, degrees, find_components(len(rows), edges))
    ]


def test_close_pairs_are_compared_in_exactly_one_cell_with_low_replication():
    rng = np.random.default_rng(0)
    vectors = random_unit_vectors(rng, 600)
    pivots = random_unit_vectors(rng, 40)
    cells = assign_cells(vectors, np.r_[pivots, pivots[:2]], 0.2)
    assert np.mean(list(map(len, cells))) < 3
    for a, b in np.argwhere(np.linalg.norm(vectors[:, None] - vectors, axis=2) <= 0.2):
        assert (cells[a][0] == cells[b][0]) + (cells[a][0] in cells[b][1:]) + (
            cells[b][0] in cells[a][1:]
        ) == 1


@pytest.mark.parametrize("threshold", [0.99, -0.5])
def test_handles_edge_cases_and_skewed_cluster_with_small_blocks(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_BLOCK", 16)
    rng = np.random.default_rng(1)
    rows = [
        (n, vector.tolist(), n % 2)
        for n, vector in enumerate(random_unit_vectors(rng, 300) * 7)
    ]
    rows += [
        (400 + n, (vector / 9 + [0, 0, 1]).tolist(), 1)
        for n, vector in enumerate(random_unit_vectors(rng, 150))
    ]
    rows += [(600 + n, [0.0, 0.1, 1.0], 1) for n in range(60)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    rows += [(700 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (720, [1.0, 1.0, 1.0], None)
    ] * 2
    rows += [
        (None, [1e200, 1e200], 0),
        (730, [1e-200, 1e-200], 0),
        (730, [1.0, 1.0], 0),
        (731, [1.0] * 5000, 9),
    ]
    assert_same_rows(
        group_similar_vectors(table(spark, SCHEMA, rows), threshold),
        brute_force(rows, threshold),
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, [3.0, -4.000001], 0)]
    assert_same_rows(
        group_similar_vectors(table(spark, SCHEMA, rows), 0.6),
        [(1, 1, 1), (2, 1, 1), (3, 0, 3)],
    )


def test_empty_table(spark):
    assert group_similar_vectors(table(spark, SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(
        queries.embedding_groups(spark, sample_dir),
        sample_dir,
        queries_sql.EMBEDDING_GROUPS,
    )
