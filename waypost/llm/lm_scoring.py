"""Score documents with a self-attention language model trained on the same corpus with Spark.

Training uses local SGD. Documents are hash-partitioned into shards of bounded size. In each round, every shard
trains its own copy of the broadcast weights, and Spark averages the updates. The number of shards per round grows
geometrically, so early rounds warm up the model cheaply and an epoch takes a logarithmic number of jobs.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm.attention import Architecture, AttentionModel
from waypost.llm.subwords import Encoder, Vocabulary
from waypost.llm.word_counts import TALLY, WordCounts
from waypost.llm.words import chunk_udf, flatten_bytes
from waypost.runtime.checkpoints import checkpoint_and_aggregate

TOKENS_PER_SHARD = 2_000_000
_WAVE_GROWTH = 12
# Sentinel index under which a shard reports its token count alongside its parameter updates.
_N_TOKENS = -1
# Cap on the sum of a shard's initial counts, since incrementing a very large 32-bit count is lost to rounding.
_COUNTS_AT_START = 1 << 22


def _id_type(n_ids: int) -> np.dtype:
    return np.min_scalar_type(n_ids).newbyteorder("<")


def _schedule_training_rounds(n_shards: int) -> Iterator[range]:
    start, size = 0, 1
    while start < n_shards:
        yield range(start, min(start + size, n_shards))
        start, size = start + size, size * _WAVE_GROWTH


class _BroadcastModel:
    """Model weights broadcast to tasks. The broadcast size depends only on the vocabulary and architecture."""

    def __init__(self, spark: SparkSession, model: AttentionModel):
        self.parameters = spark.sparkContext.broadcast(model.parameters)
        self._n_ids = model.end_id
        self._architecture = model.architecture

    @cached_property
    def _model(self) -> AttentionModel:
        return AttentionModel(self._n_ids, self._architecture, self.parameters.value)

    @cached_property
    def _start(self) -> np.ndarray:
        """Initial parameters for training a shard. Counts are scaled down uniformly, which preserves probabilities."""
        initial_parameters = self.parameters.value.copy()
        counts = initial_parameters[self._model.first_count :]
        counts *= min(_COUNTS_AT_START / counts.sum(dtype=float), 1)
        return initial_parameters

    def _unpack(self, token_ids: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(token_ids)
        ids = np.frombuffer(data, _id_type(self._n_ids))
        return ids, offsets // ids.itemsize

    def score(self, token_ids: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(self._model.score(*self._unpack(token_ids)))

    def train_shard(self, shard: pa.Table) -> pa.Table:
        """Train one pass over the shard. Return raw count deltas, and weight deltas multiplied by its token count."""
        ids, offsets = self._unpack(
            shard["token_ids"].cast(pa.large_binary()).combine_chunks().sort()
        )
        model = AttentionModel(self._n_ids, self._architecture, self._start.copy())
        model.learn(ids, offsets)
        n_tokens = len(ids) + len(shard)
        changed_indices = np.flatnonzero(model.parameters != self._start)
        deltas = (
            model.parameters[changed_indices].astype(float)
            - self._start[changed_indices]
        )
        deltas[changed_indices < model.first_count] *= n_tokens
        return pa.table(
            {
                "index": np.r_[changed_indices, _N_TOKENS],
                "change": np.r_[deltas, n_tokens],
            }
        )


def _train_round(model: AttentionModel, shards: DataFrame) -> None:
    broadcast_model = _BroadcastModel(shards.sparkSession, model)

    def train(shard: pa.Table) -> pa.Table:
        return broadcast_model.train_shard(shard)

    deltas = shards.groupBy("shard").applyInArrow(train, "index BIGINT, change DOUBLE")
    indices, sums = (
        column.to_numpy()
        for column in deltas.groupBy("index").sum("change").toArrow().columns
    )
    is_weight = (indices != _N_TOKENS) & (indices < model.first_count)
    is_count = indices >= model.first_count
    model.parameters[indices[is_weight]] += sums[is_weight] / sums[indices == _N_TOKENS]
    model.parameters[indices[is_count]] += sums[is_count]
    broadcast_model.parameters.unpersist()


def _encode_text(vocabulary: Vocabulary, baseline: WordCounts) -> Column:
    """Compute word counts (``tally``) and ``token_ids`` in a single UDF so each task needs only one Python worker."""
    count_words = baseline.tally
    encode = Encoder(vocabulary, _id_type(vocabulary.n_ids).str)

    def count_and_encode(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [count_words(texts), encode(texts)], ["tally", "token_ids"]
        )

    return chunk_udf(count_and_encode, f"STRUCT<tally: {TALLY}, token_ids: BINARY>")(
        "text"
    )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    architecture: Architecture = Architecture(),
    n_passes: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Returns ``doc_id, held_out``, the ``WordCounts`` baseline columns (``n_tokens``, ``n_known`` for those seen in
    training, the total ``train_tokens``, and ``base_score``), and the model's ``score`` over the text's
    ``n_subwords``. Both scores are log10 probabilities of the whole text, including the end-of-text token.
    Windows overlap so that every subword is scored exactly once with its full context.

    A null or empty text consists of only the end-of-text token. Without training data, the base score is 0 and the
    model keeps its initial weights. Rows with a null or duplicate id are trained on and scored like any other row.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path)
    texts = documents.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    is_training = ~F.col("held_out")
    n_subwords = (
        F.octet_length("token_ids") / _id_type(vocabulary.n_ids).itemsize
    ).cast("long") + 1
    baseline = WordCounts(texts.filter(is_training))
    encoded = texts.withColumn("read", _encode_text(vocabulary, baseline))
    rows, stats = checkpoint_and_aggregate(
        encoded.select(
            "doc_id", "held_out", "read.*", F.monotonically_increasing_id().alias("row")
        ),
        n_padded=F.zeroifnull(
            F.sum(F.when(is_training, n_subwords + architecture.stride))
        ),
    )

    model = AttentionModel(vocabulary.n_ids, architecture)
    n_shards = math.ceil(stats["n_padded"] / TOKENS_PER_SHARD)
    sharded = rows.filter(is_training).select(
        "token_ids", F.pmod(F.xxhash64("row"), F.lit(n_shards)).alias("shard")
    )
    for shard_range in list(_schedule_training_rounds(n_shards)) * n_passes:
        _train_round(
            model,
            sharded.filter(F.col("shard").between(shard_range[0], shard_range[-1])),
        )

    score = chunk_udf(_BroadcastModel(spark, model).score, "DOUBLE")("token_ids")
    scored = baseline.with_scores(
        rows.withColumns({"score": score, "n_subwords": n_subwords}).drop("token_ids")
    )
    train_tokens = F.lit(baseline.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )
