"""Score document quality with k-nearest-neighbour (k-NN) voting over labelled documents.

Texts are converted to term vectors, and a truncated SVD of the labelled vectors defines a latent semantic space
(Deerwester et al., "Indexing by Latent Semantic Analysis", 1990). The labelled embeddings are broadcast and every
document is compared with all of them, so scoring takes a single pass with no shuffle.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.words import (
    WHITESPACE,
    Words,
    chunk_udf,
    unflatten_bytes,
    flatten_bytes,
    is_within_one_text,
)

MAX_EXAMPLES = 12_000
_PRODUCTS_PER_BLOCK = 1 << 19
_TIE = 1e-9

# Character classes for the trigram features. Any other ASCII character is class 7, and non-ASCII bytes are class 0.
_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?'\"()-",
)
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, members in enumerate(_KINDS) if chr(code) in members),
        7 * (code < 128),
    )
    for code in range(256)
)
_N_TRIPLES, _N_WORD_SLOTS, _N_SIZES = 512, 480, 16
_N_TERMS = _N_TRIPLES + _N_WORD_SLOTS + 2 * _N_SIZES


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts)[1], _N_SIZES - 1)


def compute_term_vectors(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Return one row per text with the square root of each term's relative frequency within its feature group.

    The feature groups are character-class trigrams, hashed words, bucketed word bigram counts (with a separate
    bucket for a word followed by itself), and bucketed text length.
    """

    def compute_sqrt_tf(
        text_indices: np.ndarray,
        terms: np.ndarray,
        n_terms: int,
        counts: np.ndarray | None = None,
    ) -> np.ndarray:
        totals = np.bincount(
            text_indices * n_terms + terms, counts, len(texts) * n_terms
        )
        return _normalize_rows(np.sqrt(totals.reshape(-1, n_terms)))

    data, offsets = flatten_bytes(texts)
    char_classes = np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8).astype(
        np.int16
    )
    byte_rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    is_valid_trigram = is_within_one_text(byte_rows, 3)
    trigrams = (char_classes[:-2] << 6 | char_classes[1:-1] << 3 | char_classes[2:])[
        is_valid_trigram
    ]

    words = Words.split(texts, WHITESPACE)
    word_rows = words.owners().astype(np.int64)
    n_distinct = max(len(words.distinct), 1)
    bigrams = (
        (word_rows[1:] * n_distinct + words.codes[:-1]) * n_distinct + words.codes[1:]
    )[is_within_one_text(word_rows, 2)]
    bigrams, bigram_counts = np.unique(bigrams, return_counts=True)
    bigram_rows, first_words, second_words = np.unravel_index(
        bigrams, (len(texts), n_distinct, n_distinct)
    )
    return np.hstack(
        [
            compute_sqrt_tf(byte_rows[2:][is_valid_trigram], trigrams, _N_TRIPLES),
            compute_sqrt_tf(
                word_rows,
                (words.hashes() % _N_WORD_SLOTS).astype(np.int64),
                _N_WORD_SLOTS,
            ),
            compute_sqrt_tf(
                bigram_rows,
                _log2_bucket(bigram_counts) * (first_words != second_words),
                _N_SIZES,
                bigram_counts,
            ),
            compute_sqrt_tf(
                np.arange(len(texts)), _log2_bucket(np.diff(words.offsets)), _N_SIZES
            )
            / 8,
        ]
    ).astype(np.float16)


def _fit_lsa_projection(blocks: list[np.ndarray], n_dimensions: int) -> np.ndarray:
    """Return the matrix that applies IDF weighting and projects term vectors onto the top singular vectors."""
    document_frequencies = sum(np.count_nonzero(terms, axis=0) for terms in blocks)
    idf = 1 + np.log((1 + sum(map(len, blocks))) / (1 + document_frequencies))
    gram = sum(
        weighted.T @ weighted
        for weighted in (_normalize_rows(terms * idf) for terms in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return idf[:, None] * eigenvectors[:, eigenvalues > _TIE][:, -n_dimensions:]


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Return the mean label of each unit vector's nearest examples, weighted by cosine similarity.

    All examples tied with the k-th nearest are included. A vector with no positive similarity to any example gets
    the mean of all labels, or 0.5 if there are no examples.
    """
    if not len(labels):
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), labels.mean())
    kth = max(len(labels) - n_neighbours, 0)
    block_rows = max(_PRODUCTS_PER_BLOCK // len(labels), 1)
    for start in range(0, len(vectors), block_rows):
        similarities = vectors[start : start + block_rows] @ examples.T
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE, _TIE
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(labels)
        )
        weights = similarities[rows, neighbours]
        weighted_sum, total_weight = (
            np.bincount(rows, values, len(similarities))
            for values in (weights * labels[neighbours], weights)
        )
        np.divide(
            weighted_sum,
            total_weight,
            out=scores[start : start + block_rows],
            where=total_weight > 0,
        )
    return scores.round(12)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labelled documents with the lowest id hashes. Return their ``label`` and ``terms`` in one partition."""

    def encode_term_vectors(texts: pa.LargeBinaryArray) -> pa.Array:
        terms = compute_term_vectors(texts)
        return unflatten_bytes(
            terms.tobytes(), np.arange(len(terms) + 1) * terms[0].nbytes
        ).cast(pa.binary())

    sample_order = F.xxhash64("doc_id"), "doc_id"
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = texts.select(
        "doc_id",
        "label",
        chunk_udf(encode_term_vectors, "BINARY")("text").alias("terms"),
    ).distinct()
    return examples.orderBy(*sample_order, "terms").limit(max_examples).coalesce(1)


def _embed_examples(
    n_dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the latent ``vector`` of each term, in order and with a null ``label``, followed by each example's."""
    blocks = [
        (
            np.frombuffer(b"".join(block["terms"].to_pylist()), np.float16).reshape(
                -1, _N_TERMS
            ),
            block["label"],
        )
        for batch in batches
        for block in pa.Table.from_batches([batch]).to_batches(_N_TERMS)
    ]
    if blocks:
        projection = _fit_lsa_projection([terms for terms, _ in blocks], n_dimensions)
        yield pa.record_batch(
            {
                "vector": list(projection),
                "label": pa.nulls(len(projection), pa.float64()),
            }
        )
        for terms, labels in blocks:
            yield pa.record_batch(
                {"vector": list(_normalize_rows(terms @ projection)), "label": labels}
            )


class QualityModel:
    """A k-NN quality model fitted on the documents labelled 0 or 1 in ``labels`` (``doc_id, label``).

    At most ``max_examples`` documents are used, sampled by id hash. This bounds the memory of the task that fits
    the projection (2 KB per example) and the broadcast size (``n_dimensions`` doubles per example). Other label
    values, including null, and labels with no matching document are ignored. Multiple labels for one document
    are averaged, and duplicate document rows count once.
    """

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        n_dimensions: int = 32,
        n_neighbours: int = 9,
    ):
        if min(max_examples, n_dimensions, n_neighbours) < 1:
            raise ValueError(
                "the numbers of examples, dimensions and neighbours must be positive"
            )
        embed = partial(_embed_examples, n_dimensions)
        embeddings = _sample_training_examples(
            documents, labels, max_examples
        ).mapInArrow(embed, "vector ARRAY<DOUBLE>, label DOUBLE")
        vectors, label_values = (
            column.to_numpy() for column in embeddings.toArrow().columns
        )
        projection, examples = np.split(
            np.stack(vectors) if len(vectors) else np.zeros((_N_TERMS, 0)), [_N_TERMS]
        )
        self._fitted = documents.sparkSession.sparkContext.broadcast(
            (projection, examples, label_values[_N_TERMS:])
        )
        self._n_neighbours = n_neighbours

    def _score_chunk(self, texts: pa.LargeBinaryArray) -> pa.Array:
        projection, examples, labels = self._fitted.value
        return pa.array(
            predict_knn(
                _normalize_rows(compute_term_vectors(texts) @ projection),
                examples,
                labels,
                self._n_neighbours,
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where higher means label 1 is more likely.

        The score is computed from the full text and does not depend on other rows or columns. A null text is
        scored as an empty string. If the model has no training examples, every score is 0.5.
        """
        return chunk_udf(self._score_chunk, "DOUBLE")(text)
