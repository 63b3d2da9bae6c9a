"""Count BPE tokens without materializing token ids."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from waypost.llm.byte_pairs import count_merges, parse_merge_ranks
from waypost.llm.subwords import BYTE_TO_SYMBOL, Vocabulary
from waypost.llm.words import chunk_udf

# A task clears its cache once it holds more than this many words. This affects speed but not results.
_REMEMBERED_WORDS = 600_000
_LONGEST_REMEMBERED = 64
# Fast path for the most common kind of word, which the pre-tokenizer would not split.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


class TokenCounter:
    """Counts tokens in chunks of texts within a task, caching the count for each distinct word."""

    def __init__(self, vocabulary: Vocabulary):
        if not vocabulary.is_byte_level_bpe:
            raise ValueError(
                "counting by merges needs a plain byte-level BPE tokenizer"
            )
        self._vocabulary, self._known = vocabulary, {}
        longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._special_token = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

    @cached_property
    def _ranks(self) -> dict[tuple[str, str], int]:
        return parse_merge_ranks(self._vocabulary.definition())

    def _count(self, word: bytes) -> int:
        parts = self._special_token.split(word.decode(errors="replace"))
        if len(parts) == 1 and _LATIN_WORD.fullmatch(parts[0]):
            pre_tokens = [word.decode("latin-1").translate(BYTE_TO_SYMBOL)]
        else:
            pre_tokens = [
                pre_token
                for part in parts
                for pre_token, _ in self._splitter.pre_tokenize_str(part)
            ]
        n_tokens = len(parts) - 1
        for pre_token in pre_tokens:
            n_tokens += len(pre_token) - count_merges(pre_token, self._ranks)
        if len(word) <= _LONGEST_REMEMBERED:
            self._known[word] = n_tokens
        return n_tokens

    def __call__(self, texts: pa.LargeBinaryArray) -> pa.Array:
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        words = self._vocabulary.independent_words(texts)
        get_cached_count = self._known.get
        counts = np.array(
            [
                get_cached_count(word) or self._count(word)
                for word in words.vocabulary()
            ],
            np.int64,
        )
        return pa.array(words.totals(counts.take(words.codes)))


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row, in a single pass without a shuffle.

    The token count is the number of initial symbols minus the number of merges applied, which equals the number
    of ids the byte-level BPE tokenizer produces. No special tokens are added; a literal special token in the
    text counts as one token. Null and empty texts have zero bytes and zero tokens. Each row is counted
    independently and without truncation, even if its id is null or duplicated.
    """
    count_tokens_udf = chunk_udf(
        TokenCounter(Vocabulary(documents.sparkSession, tokenizer_path)), "BIGINT"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return documents.select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens_udf("text").alias("n_tokens")
    )
