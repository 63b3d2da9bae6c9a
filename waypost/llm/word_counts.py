"""Exact corpus word counts, used as a unigram baseline for language model scores."""

import math
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.words import WHITESPACE, WordIndex, Words, map_chunks
from waypost.runtime.checkpoints import checkpoint_and_aggregate

FREQUENT_BYTES = 16 << 20
_BYTES_PER_ENTRY = 32
_CHUNK_BYTES = 6 << 20
# Words are never empty, so the empty string can serve as the end-of-text token.
_END = b""
TALLY = "STRUCT<n_tokens: LONG, n_known: LONG, log_counts: DOUBLE, rare: ARRAY<STRUCT<word: BINARY, times: LONG>>>"


def _count_words(texts: pa.LargeBinaryArray) -> pa.RecordBatch:
    words = Words.split(texts, WHITESPACE)
    distinct = pa.concat_arrays([words.distinct.cast(pa.binary()), pa.array([_END])])
    return pa.record_batch(
        {"word": distinct, "count": np.r_[np.bincount(words.codes), len(texts)]}
    )


class _UnigramScorer:
    def __init__(self, frequent_words: Broadcast, n_ends: int):
        self._frequent = frequent_words
        self._n_ends = n_ends

    @cached_property
    def _lookup(self) -> tuple[WordIndex, np.ndarray]:
        """The frequent-word index and log10(count + 1) by row. Hash collisions keep the more frequent word."""
        index = WordIndex()
        index.add(self._frequent.value["word"].cast(pa.large_binary()).combine_chunks())
        return index, np.log10(np.r_[0, self._frequent.value["count"]] + 1)

    def __call__(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        words, (index, log_counts) = Words.split(texts, WHITESPACE), self._lookup
        rows = index.find(words.in_order)
        rare_words = words.at(np.flatnonzero(rows == 0))
        text_word_keys, counts = np.unique(
            rare_words.owners().astype(np.int64) << 32 | rare_words.codes,
            return_counts=True,
        )
        entries = pa.record_batch(
            {
                "word": rare_words.distinct.take(text_word_keys & 0xFFFFFFFF).cast(
                    pa.binary()
                ),
                "times": counts,
            }
        )
        entry_offsets = np.searchsorted(
            text_word_keys >> 32, np.arange(len(texts) + 1)
        ).astype(np.int32)
        fields = {
            "n_tokens": np.diff(words.offsets) + 1,
            "n_known": np.diff(words.offsets - rare_words.offsets) + (self._n_ends > 0),
            "log_counts": words.totals(log_counts.take(rows))
            + np.log10(self._n_ends + 1),
            "rare": pa.ListArray.from_arrays(entry_offsets, entries.to_struct_array()),
        }
        return pa.record_batch(fields).to_struct_array()


class WordCounts:
    """A unigram model with add-one smoothing, built from the token counts of all rows in ``training``.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token. Scoring has
    two steps. First, ``tally`` computes a ``TALLY`` struct for each text in a chunk using the most frequent
    words, which are broadcast up to a limit of ``FREQUENT_BYTES``. Then ``with_scores`` looks up the remaining
    words with a join, where none is frequent enough to cause skew.
    """

    def __init__(self, training: DataFrame):
        partial_counts = map_chunks(
            training, _count_words, "word BINARY, count BIGINT", _CHUNK_BYTES
        )
        counts, totals = checkpoint_and_aggregate(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            n_tokens=F.zeroifnull(F.sum("count")),
            n_distinct=F.count("*"),
            n_ends=F.zeroifnull(F.sum(F.when(F.col("word") == _END, F.col("count")))),
        )
        self.n_tokens = totals["n_tokens"]
        self.n_distinct = totals["n_distinct"]

        entry_bytes = F.octet_length("word") + _BYTES_PER_ENTRY
        priority = F.floor(4 * F.log2(F.col("count") / entry_bytes))
        tiers = sorted(
            counts.groupBy(priority).agg(F.sum(entry_bytes)).collect(), reverse=True
        )
        cumulative_bytes = accumulate(n_bytes for _, n_bytes in tiers)
        is_frequent = priority.isin(
            [
                tier
                for (tier, _), n_bytes in zip(tiers, cumulative_bytes)
                if n_bytes <= FREQUENT_BYTES
            ]
        )
        self._counts = counts
        frequent_words = training.sparkSession.sparkContext.broadcast(
            counts.filter(is_frequent).toArrow().sort_by("count")
        )
        self.tally = _UnigramScorer(frequent_words, totals["n_ends"])

    def with_scores(self, rows: DataFrame) -> DataFrame:
        """Replace ``tally`` with ``n_tokens, n_known, base_score``. Input must be checkpointed and unique on ``row``."""
        rare_counts = (
            rows.select("row", F.inline("tally.rare"))
            .join(self._counts, "word")
            .groupBy("row")
        )
        log_counts = F.sum(F.col("times") * F.log10(F.col("count") + 1))
        rare_counts = rare_counts.agg(
            F.sum("times").alias("n_rare"), log_counts.alias("rare_log_counts")
        )
        log_totals = F.col("tally.n_tokens") * math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        scores = {
            "n_tokens": F.col("tally.n_tokens"),
            "n_known": F.col("tally.n_known") + F.zeroifnull("n_rare"),
            "base_score": F.col("tally.log_counts")
            + F.zeroifnull("rare_log_counts")
            - log_totals,
        }
        return (
            rows.join(rare_counts, "row", "left")
            .withColumns(scores)
            .drop("tally", "n_rare", "rare_log_counts")
        )
