"""Split Arrow batches of text into words within a task, without allocating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 2 << 20
# Overhead added to the size of each text, which also caps the number of rows per chunk.
_BYTES_PER_ROW = 1 << 10
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SLOT_BITS = 21
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

T = TypeVar("T")


def _get_offsets(values: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )


def flatten_bytes(values: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated values and their offsets, which run from 0 to the total length."""
    offsets = _get_offsets(values)
    return (
        values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def unflatten_bytes(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from concatenated values and their offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Yield the values as binary chunks that exceed ``chunk_bytes`` by at most one value. Nulls become empty."""
    for batch in filter(len, batches):
        values = batch.cast(pa.large_binary()).fill_null(b"")
        chunk_ids = (
            _get_offsets(values)[:-1] + np.arange(len(values)) * _BYTES_PER_ROW
        ) // chunk_bytes
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(values)]
        ):
            yield values[start:stop]


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless already configured, as the JVM and Python each hold several copies of a batch."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _run_and_release_memory(
    func: Callable[[pa.LargeBinaryArray], T], chunks: Iterable[pa.LargeBinaryArray]
) -> Iterator[T]:
    """Apply ``func`` to each chunk, then release unused memory from the Arrow pools.

    Python workers are reused across tasks, so freed memory is returned to the OS before the next operator runs.
    """
    yield from map(func, chunks)
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def map_chunks(
    documents: DataFrame,
    func: Callable[[pa.LargeBinaryArray], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of the ``text`` column and return the resulting rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _run_and_release_memory(
            func, iter_chunks((batch["text"] for batch in batches), chunk_bytes)
        )

    _set_default_arrow_batch_size(documents.sparkSession)
    return documents.select("text").mapInArrow(process_batches, schema)


def chunk_udf(
    func: Callable[[pa.LargeBinaryArray], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF over chunks of a string or binary column. It must return one value per row."""

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _run_and_release_memory(func, iter_chunks(batches))

    _set_default_arrow_batch_size(SparkSession.active())
    return process_batches


@dataclass(frozen=True)
class Words:
    """The words in a chunk of texts. The words of text ``i`` are ``in_order[offsets[i]:offsets[i + 1]]``."""

    in_order: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.LargeBinaryArray, separators: bytes) -> "Words":
        """Split texts on runs of the ASCII ``separators`` and ASCII-lowercase the resulting words."""
        data, text_offsets = flatten_bytes(texts)
        is_word_byte = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(is_word_byte > is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte > is_continuation[1:])
        word_bytes = data.translate(bytes(range(256)).lower(), separators)
        return cls(
            unflatten_bytes(word_bytes, np.r_[0, np.cumsum(ends - starts + 1)]),
            np.searchsorted(starts, text_offsets),
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.in_order.dictionary_encode()

    @property
    def distinct(self) -> pa.LargeBinaryArray:
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index into ``distinct`` of each word in ``in_order``."""
        return self._encoded.indices.to_numpy()

    def at(self, positions: np.ndarray) -> "Words":
        """Select the words at ``positions``, which must be in ascending order."""
        return Words(
            self.in_order.take(positions), np.searchsorted(positions, self.offsets)
        )

    def vocabulary(self) -> list[bytes]:
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in ``in_order``."""
        return np.fromiter(map(xxh3_64_intdigest, self.vocabulary()), np.uint64).take(
            self.codes
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by text, given one value per word in ``in_order``."""
        return np.add.reduceat(np.r_[values, 0], self.offsets)[:-1] * (
            np.diff(self.offsets) > 0
        )


class WordIndex:
    """A direct-mapped cache from word to row index, several times faster than rebuilding a hash table per chunk.

    On a collision, a slot keeps only the most recently added word. A lookup may therefore miss and return the
    reserved row 0, but it never returns another word's row.
    """

    def __init__(self):
        self.words = pa.array([b""], pa.large_binary())
        self._rows = np.zeros(1 << _SLOT_BITS, np.int32)

    @staticmethod
    def _slots(words: pa.LargeBinaryArray) -> np.ndarray:
        """Compute each word's slot by hashing its first and last eight bytes."""
        data, offsets = flatten_bytes(words)
        byte_windows = np.ndarray(
            len(data) + 9, "<u8", bytes(8) + data + bytes(8), strides=1
        )
        padding_bits = (8 * np.maximum(8 - np.diff(offsets), 0)).view(np.uint64)
        prefixes = byte_windows[offsets[:-1] + 8] << padding_bits
        suffixes = byte_windows[offsets[1:]] >> padding_bits
        return (
            (prefixes * np.uint64(_HASH_MULTIPLIER) + suffixes)
            * np.uint64(_HASH_MULTIPLIER)
            >> 64 - _SLOT_BITS
        ).view(np.int64)

    def add(self, words: pa.LargeBinaryArray) -> np.ndarray:
        rows = self._rows[self._slots(words)] = len(self.words) + np.arange(len(words))
        self.words = pa.concat_arrays([self.words, words])
        return rows

    def find(self, words: pa.LargeBinaryArray) -> np.ndarray:
        rows = self._rows.take(self._slots(words))
        return rows * np.asarray(pc.equal(self.words.take(rows), words))


def hash_ngrams(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a hash of each n-gram of ``n_words`` words, indexed by start position."""
    n_ngrams = max(len(word_hashes) - n_words + 1, 0)
    hashes = word_hashes[:n_ngrams].copy()
    for shift in range(1, n_words):
        hashes *= np.uint64(_HASH_MULTIPLIER)
        hashes += word_hashes[shift : shift + n_ngrams]
    return hashes.view(np.int64)


def hash_phrase(words: list[bytes]) -> int:
    """Return the hash that ``hash_ngrams`` produces for this sequence of lowercase words."""
    return int(
        hash_ngrams(np.fromiter(map(xxh3_64_intdigest, words), np.uint64), len(words))[
            0
        ]
    )


def is_within_one_text(text_indices: np.ndarray, n_words: int) -> np.ndarray:
    """Return a mask of the n-grams of ``n_words`` words that do not cross a text boundary."""
    end_text_indices = text_indices[n_words - 1 :]
    return text_indices[: len(end_text_indices)] == end_text_indices
