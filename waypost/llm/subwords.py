"""Tokenize a corpus with a pretrained tokenizer, caching each distinct word's token ids per task."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from waypost.llm.byte_pairs import count_merges, parse_merge_ranks
from waypost.llm.words import (
    WordIndex,
    Words,
    chunk_udf,
    unflatten_bytes,
    flatten_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_FILE_BYTES = 128 << 20
_REMEMBERED_BYTES = 16 << 20

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest, in order, to U+0100 and up.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if code == ord(" ") or not chr(code).isprintable()
]
BYTE_TO_SYMBOL = {code: 256 + index for index, code in enumerate(_NON_PRINTABLE_BYTES)}
# Pre-tokenization pattern that byte-level tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Visible Latin and Cyrillic characters, which all the libraries classify alike regardless of Unicode version.
_FAST_PATH_CHARS = "!-~\u00c0-\u036f\u0400-\u04ff"
# The bulk encoder's regex engine overflows its stack on about a million whitespace characters.
_MAX_FAST_PATH_LENGTH = 100_000
_FAST_PATH_PATTERN = re.compile(
    f"[ \t\r\n{_FAST_PATH_CHARS}]{{0,{_MAX_FAST_PATH_LENGTH}}}"
)
# Words matching this pattern can be concatenated in any order without changing their tokens.
_JOINABLE_PATTERN = f"^[ \n][{_FAST_PATH_CHARS}]+$"


def _is_byte_level_bpe(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and all(
            chr(code).translate(BYTE_TO_SYMBOL) in model["vocab"] for code in range(256)
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in definition["added_tokens"]
        )
    )


def _ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for tiktoken, or return None if merging by lowest id may differ from the merge list.

    The two are equivalent if ids increase in merge order and every merged token encodes to itself in isolation.
    """
    vocab = definition["model"]["vocab"]
    merge_ranks = parse_merge_ranks(definition)
    merged = list(map("".join, merge_ranks))
    if merged != sorted(set(merged), key=vocab.get) or any(
        len(token) - count_merges(token, merge_ranks) > 1 for token in merged
    ):
        return None
    symbol_to_byte = {symbol: code for code, symbol in BYTE_TO_SYMBOL.items()}
    tokens = [*bytes(range(256)).decode("latin-1").translate(BYTE_TO_SYMBOL), *merged]
    return {
        token.translate(symbol_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }


class Vocabulary:
    """A ``tokenizers`` JSON file, loaded on the driver and broadcast to the executors.

    ``path`` defaults to ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        if file.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{file} is too large to be a tokenizer")
        source = file.read_text(encoding="utf-8")
        definition = json.loads(source)
        self.n_ids = max(
            [
                len(definition["model"]["vocab"]),
                *(token["id"] + 1 for token in definition["added_tokens"]),
            ]
        )
        self.special_tokens = [token["content"] for token in definition["added_tokens"]]
        self.is_byte_level_bpe = _is_byte_level_bpe(definition)
        self._source = spark.sparkContext.broadcast(source)
        self._ranks = spark.sparkContext.broadcast(
            _ranks(definition) if self.is_byte_level_bpe else None
        )

    def definition(self) -> dict:
        return json.loads(self._source.value)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._source.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def bulk_encoder(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """A faster tiktoken encoder for the same vocabulary, and the byte length of each token by id."""
        ranks = self._ranks.value
        token_lengths = np.zeros(self.n_ids, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        return (
            tiktoken.Encoding(
                "bulk", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            ),
            token_lengths,
        )

    def encode(self, text: str) -> list[int]:
        """Return a text's token ids. The ``tokenizers`` fallback is memory-intensive, so it is loaded lazily."""
        if (
            self._ranks.value
            and _FAST_PATH_PATTERN.fullmatch(text)
            and not any(token in text for token in self.special_tokens)
        ):
            return self.bulk_encoder[0].encode_ordinary(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def can_join(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return a mask of the words that ``bulk_encoder`` encodes correctly when concatenated with one another."""
        is_joinable = np.asarray(
            pc.match_substring_regex(words.view(pa.large_string()), _JOINABLE_PATTERN)
        )
        for token in self.special_tokens:
            is_joinable = is_joinable & ~np.asarray(pc.match_substring(words, token))
        return is_joinable & (self._ranks.value is not None)

    def independent_words(self, texts: pa.LargeBinaryArray) -> Words:
        """Split texts into segments that tokenize the same in isolation as in context.

        A byte-level tokenizer always starts a new token at a space or LF that follows visible ASCII or U+00C0 to
        U+07FF, and at a period or comma that follows a-z. Texts are not split for other tokenizers.
        """
        data, text_offsets = flatten_bytes(texts)
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.is_byte_level_bpe:

            def in_range(low: int, high: int) -> np.ndarray:
                return codes - np.uint8(low) <= high - low

            is_boundary[1:] = in_range(*b"!~")
            is_boundary[2:] |= in_range(0xC3, 0xDF)[:-1]
            is_boundary[:-1] &= (codes == ord(" ")) | (codes == ord("\n"))
            is_boundary[1:-1] |= (
                in_range(*b"az")[:-1] & ((codes == ord(".")) | (codes == ord(",")))[1:]
            )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return Words(
            unflatten_bytes(data, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )

    def token_ids(self, text: Column | str, id_type: str = "<u4") -> Column:
        """Encode each full text as BINARY, packing its ids as NumPy dtype ``id_type``. No special tokens are added."""
        return chunk_udf(Encoder(self, id_type), "BINARY")(text)


class Encoder:
    """Encodes chunks of texts within a task, caching the token ids of previously seen words."""

    def __init__(self, vocabulary: Vocabulary, id_type: str):
        self._vocabulary = vocabulary
        self._id_type = id_type
        self._known = self._ids = None

    def _encode_joined(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        if not len(words):
            return words
        (encoder, token_lengths), (data, offsets) = (
            self._vocabulary.bulk_encoder,
            flatten_bytes(words),
        )
        ids = encoder.encode_to_numpy(data.decode(), disallowed_special=()).astype(
            self._id_type
        )
        return unflatten_bytes(
            ids.tobytes(),
            np.searchsorted(token_lengths[ids].cumsum(), offsets, "right")
            * ids.itemsize,
        )

    def _encode_singly(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        encoded = (
            self._vocabulary.encode(word.decode(errors="replace"))
            for word in words.to_pylist()
        )
        return pa.array(
            [np.array(ids, self._id_type).tobytes() for ids in encoded],
            pa.large_binary(),
        )

    def _encode(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode joinable words in one bulk call and the rest individually, preserving input order."""
        is_joinable = self._vocabulary.can_join(words)
        single_ids = self._encode_singly(words.filter(~is_joinable))
        bulk_ids = self._encode_joined(words.filter(is_joinable))
        indices = (
            np.where(
                is_joinable,
                len(single_ids) + is_joinable.cumsum(),
                (~is_joinable).cumsum(),
            )
            - 1
        )
        return pa.concat_arrays([single_ids, bulk_ids]).take(indices)

    def __call__(self, texts: pa.LargeBinaryArray) -> pa.BinaryArray:
        if self._known is None or self._known.words.nbytes > _REMEMBERED_BYTES:
            self._known, self._ids = WordIndex(), pa.array([b""], pa.large_binary())
        words = self._vocabulary.independent_words(texts)
        cache_rows = self._known.find(words.in_order)
        cache_misses = np.flatnonzero(cache_rows == 0)
        new_words = words.at(cache_misses)
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words.distinct)])
        cache_rows[cache_misses] = self._known.add(new_words.distinct).take(
            new_words.codes
        )
        ids, offsets = flatten_bytes(self._ids.take(cache_rows))
        return unflatten_bytes(ids, offsets[words.offsets]).cast(pa.binary())
