import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ids_of,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows
from waypost.llm import attention, lm_scoring, queries, word_counts
from waypost.llm.attention import Architecture, AttentionModel
from waypost.llm.lm_scoring import score_documents

SMALL_ARCHITECTURE = Architecture(width=4, n_classes=3, context=3, stride=5)


def make_float64_model(n_ids, architecture):
    return AttentionModel(
        n_ids,
        architecture,
        AttentionModel(n_ids, architecture).parameters.astype(float) * 2,
    )


def reference_log10_prob(model, ids):
    """Compute the log10 probability of ``ids`` one token at a time, directly from the model definition."""

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    weights = model.weights
    tokens = [model.end_id, *ids, model.end_id]
    total = 0
    for position in range(1, len(tokens)):
        keys = weights["embedding"][
            :, tokens[max(position - model.architecture.context, 0) : position]
        ]
        scores = (
            weights["query_key"] @ keys[:, -1] @ keys
            + weights["distance_bias"][-keys.shape[1] :, 0]
        )
        class_probs = softmax(
            weights["output"] @ np.r_[keys[:, -1], keys @ softmax(scores)]
        )
        next_token_probs = class_probs @ (
            weights["counts"][:, :-1]
            / weights["counts"][:, :-1].sum(axis=1, keepdims=True)
        )
        assert next_token_probs.sum() == pytest.approx(1)
        total += math.log10(next_token_probs[tokens[position]])
    return total


def expected_baseline_scores(rows, is_held_out):
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in rows
    ]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        baseline_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, baseline_score


def test_overlapping_windows_score_each_token_once_with_causal_context(monkeypatch):
    monkeypatch.setattr(attention, "_SQUARINGS", 26)
    monkeypatch.setattr(attention, "_TOKENS_PER_BATCH", 15)
    model = make_float64_model(7, SMALL_ARCHITECTURE)
    rng = np.random.default_rng(0)
    sequences = [rng.integers(0, 7, length) for length in (0, 1, 4, 5, 6, 23, 0)]
    scores = model.score(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert scores == pytest.approx(
        [reference_log10_prob(model, ids) for ids in sequences], rel=1e-5
    )


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(attention, "_SQUARINGS", 18)
    model = make_float64_model(7, SMALL_ARCHITECTURE)
    batch = model.windows(
        np.random.default_rng(1).integers(0, 7, 20), np.array([0, 13, 20])
    )[0].T.copy()
    gradients, input_gradients, _ = model.gradients(batch)
    gradients["embedding"] = input_gradients @ np.eye(9)[batch[:-1].ravel()]
    for name, gradient in gradients.items():
        for index in np.ndindex(gradient.shape):
            log_likelihoods = []
            for step in 1e-3, -2e-3, 1e-3:
                model.weights[name][index] += step
                log_likelihoods.append(
                    model.log10_probabilities(batch).sum() * math.log(10)
                )
            assert gradient[index] == pytest.approx(
                (log_likelihoods[0] - log_likelihoods[1]) / 2e-3, abs=1e-3
            ), (name, index)


def test_attention_learns_to_copy_from_three_tokens_back():
    rng = np.random.default_rng(2)
    ids = np.tile(rng.integers(0, 6, (6000, 3)), 20).ravel()
    offsets = np.arange(6001) * 60
    model = AttentionModel(6, Architecture())
    for _ in range(3):
        model.learn(ids, offsets)
    bigram_baseline = math.log10(1 / 6)
    assert model.score(ids, offsets).sum() / len(ids) > bigram_baseline / 2


@pytest.mark.parametrize("n_seen", [1e6, 1e13])
def test_train_shard_counts_all_tokens_regardless_of_prior_counts(spark, n_seen):
    token_probs = 1 / np.arange(1, 201)
    token_probs /= token_probs.sum()
    model = AttentionModel(len(token_probs), Architecture())
    model.weights["counts"][:, : len(token_probs)] += (
        n_seen * token_probs / model.architecture.n_classes
    )
    sequences = (
        np.random.default_rng(3)
        .choice(len(token_probs), (100, 500), p=token_probs)
        .astype(np.uint8)
    )
    updates = lm_scoring._BroadcastModel(spark, model).train_shard(
        pa.table({"token_ids": list(map(bytes, sequences))})
    )
    indices, deltas = (column.to_numpy() for column in updates.columns)
    assert deltas[indices >= model.first_count].sum() == pytest.approx(
        sequences.size + len(sequences), rel=0.01
    )


def test_handles_edge_cases_across_many_shards_with_join_fallback(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_SHARD", 60_000)
    monkeypatch.setattr(word_counts, "FREQUENT_BYTES", 2000)
    words = "one two three four five six seven eight nine ten".split() * 30
    rows = [(n, " ".join(words)) for n in range(2, 400)] + [
        (0, " ".join(words)),
        (400, generate_text(0, 99) + " unseen"),
    ]
    rows += [(1, " ".join(random.Random(0).sample(words, len(words)))), *EDGE_CASE_ROWS]
    scored = score_documents(
        documents(spark, rows), held_out=F.col("doc_id").isin(0, 1, 400)
    ).collect()
    assert_same_rows(
        [row[:6] for row in scored],
        expected_baseline_scores(rows, {0, 1, 400}.__contains__),
    )
    assert sum(row.n_subwords for row in scored) == sum(
        len(ids_of(text)) + 1 for _, text in rows
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert by_id[0].score > by_id[1].score / 2 and by_id[9001].score == pytest.approx(
        by_id[9002].score
    )


def test_empty_training_set(spark):
    [row] = score_documents(
        documents(spark, [(1, "two words")]), held_out=F.lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.score < 0
    assert score_documents(documents(spark, []), held_out=F.lit(False)).collect() == []


def test_query_beats_subword_unigram_baseline_on_held_out_documents(spark, sample_dir):
    def is_held_out(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 7 == 2

    rows = read_sample_rows(sample_dir)
    scored = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in scored], expected_baseline_scores(rows, is_held_out)
    )
    counts = {True: Counter(), False: Counter()}
    for doc_id, text in rows:
        counts[is_held_out(doc_id)].update([*ids_of(text), None])
    n_training_tokens = counts[False].total()
    unigram_score = sum(
        n * math.log10(max(counts[False][token], 0.5) / n_training_tokens)
        for token, n in counts[True].items()
    )
    assert sum(row.score for row in scored if row.held_out) > 0.85 * unigram_score
