import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    table,
)
from waypost.llm import quality, queries
from waypost.llm.quality import QualityModel, predict_knn

# The synthetic low-quality texts are either uppercase with exclamation marks or a single repeated word.
HIGH_QUALITY_TEXTS = [generate_text(seed, 80) for seed in range(40)]
LOW_QUALITY_TEXTS = [
    text.upper().replace(" ", "!! ") for text in HIGH_QUALITY_TEXTS[:20]
] + [f"{generate_text(seed, 1)} " * 80 for seed in range(20)]
TEXTS = list(enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
LABELS = [(doc_id, int(doc_id < 40)) for doc_id, _ in TEXTS if doc_id % 4]


def scores(spark, rows, labels, **options):
    df = documents(spark, rows)
    model = QualityModel(
        df, table(spark, "doc_id BIGINT, label INT", labels), **options
    )
    return df.select("doc_id", "text", model.score("text").alias("score"))


def test_blockwise_knn_matches_brute_force(monkeypatch):
    monkeypatch.setattr(quality, "_PRODUCTS_PER_BLOCK", 700)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors = vectors[:50]
    examples = vectors[50:]
    labels = rng.integers(0, 2, 100)
    neighbour_indices = [np.argsort(-examples @ vector)[:5] for vector in query_vectors]
    expected = [
        np.average(labels[indices], weights=examples[indices] @ vector)
        for indices, vector in zip(neighbour_indices, query_vectors)
    ]
    assert predict_knn(query_vectors, examples, labels, 5) == pytest.approx(expected)


def test_knn_includes_tied_neighbours_and_falls_back_to_mean_label():
    examples = np.array([[1.0, 0], [1, 0], [0.6, 0.8]])
    labels = np.array([1.0, 0, 0])
    assert predict_knn(
        np.array([[1.0, 0], [-1, 0], [0, 0]]), examples, labels, 1
    ) == pytest.approx([1 / 2, 1 / 3, 1 / 3])


def test_scores_unlabelled_documents_from_neighbours_with_edge_case_rows(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (555, 0),
        (9001, 0),
        (9008, 1),
    ]
    scored_df = scores(spark, TEXTS + EDGE_CASE_ROWS, LABELS + edge_case_labels)
    assert "Exchange" not in get_executed_plan(scored_df)
    rows = scored_df.collect()
    assert len(rows) == len(TEXTS + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.score > 0.5) == (row.doc_id < 40)
        for row in rows
        if row.doc_id in range(80)
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


def test_max_examples_limits_training_set(spark):
    assert (
        len(
            {
                row.score
                for row in scores(spark, TEXTS, LABELS, max_examples=1).collect()
            }
        )
        == 1
    )


def test_empty_tables(spark):
    assert {row.score for row in scores(spark, TEXTS, []).collect()} == {0.5}
    assert scores(spark, [], LABELS).collect() == []


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(read_sample_rows(sample_dir, "labels", ("doc_id", "quality")))
    scored_rows = sorted(queries.quality_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, predicted in held_out_predictions.items()
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        label ^ (doc_id in held_out_predictions) for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scored_rows
