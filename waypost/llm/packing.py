"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost. Pieces are processed longest first.
Among the sequences where a piece fits all three limits, it goes to the one with the smallest weighted norm of
residual capacity (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from waypost.llm.subwords import Vocabulary
from waypost.runtime.checkpoints import checkpoint_and_count

PIECES_PER_POOL = 8192
_BYTES_PER_ID = 4


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a single training sequence.

    Attention does not cross piece boundaries, so its cost is the sum of the squared piece lengths. The default
    limit is the cost of one full-length piece. ``weights`` apply to the unused fractions of token, document and
    attention capacity when comparing candidate sequences; the default prioritizes token utilization.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if self.limits.min() < 1 or min(self.weights) < 0:
            raise ValueError(
                "capacities must be positive and weights must not be negative"
            )

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence index and offset within that sequence."""
    if (lengths > capacity.longest_piece).any():
        raise ValueError(
            f"no sequence can hold a piece of more than {capacity.longest_piece} tokens"
        )
    limits = capacity.limits.astype(float)
    scale = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2])
    residual = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    n_open = 0
    for piece, demand in enumerate(demands.T):
        candidates = np.flatnonzero(residual[0, :n_open] >= demand[0])
        remaining = residual.take(candidates, axis=1) - demand[:, None]
        norms = np.where(remaining.min(axis=0) >= 0, scale @ remaining**2, np.inf)
        best_sequence = (
            candidates[norms.argmin()] if norms.min(initial=np.inf) < np.inf else n_open
        )
        sequences[piece], offsets[piece] = (
            best_sequence,
            limits[0] - residual[0, best_sequence],
        )
        residual[:, best_sequence] -= demand
        n_open = max(n_open, best_sequence + 1)
    return sequences, offsets


def split_into_pieces(
    documents: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it does not fit in a single sequence.

    Returns ``doc_id, piece, start, length, token_ids``, with ``token_ids`` encoded as little-endian 32-bit
    integers. Every piece after a document's first has the maximum allowed length. A null or empty text yields one
    piece containing only ``end_id``. Rows with a null or duplicate id are split like any other row.
    """
    ids = Vocabulary(documents.sparkSession, tokenizer_path).token_ids("text")
    tokenized = documents.select(
        "doc_id",
        F.concat(ids, F.lit(end_id.to_bytes(_BYTES_PER_ID, "little"))).alias("ids"),
    )
    max_length = capacity.longest_piece
    n_ids = (F.octet_length("ids") / _BYTES_PER_ID).cast("long")
    end_offsets = F.sequence((n_ids - 1) % max_length + 1, n_ids, F.lit(max_length))
    start = F.greatest(F.col("end") - max_length, F.lit(0))
    length = F.col("end") - start
    return tokenized.select(
        "*", F.posexplode(end_offsets).alias("piece", "end")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", start * _BYTES_PER_ID + 1, length * _BYTES_PER_ID).alias(
            "token_ids"
        ),
    )


def assign_to_sequences(
    pieces: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id, piece, length``, passing other columns through.

    Pieces are hash-partitioned into pools of about ``PIECES_PER_POOL``, so each pool reflects the corpus's length
    distribution regardless of input order. Pools are packed independently. Ties in length are broken by id.
    """
    pieces, n_pieces = checkpoint_and_count(pieces.drop("sequence_id", "offset"))
    n_pools = max(math.ceil(n_pieces / PIECES_PER_POOL), 1)
    # The checkpoint's row index spreads out pieces with null or duplicate ids and is stable across task retries.
    pool_id = F.pmod(
        F.xxhash64("doc_id", "piece", pieces.metadataColumn("_metadata")["row_index"]),
        F.lit(n_pools),
    )

    def pack_pool(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = pack_best_fit(rows["length"].to_numpy(), capacity)
        rows = rows.append_column("sequence_id", [sequences * n_pools + key[0].as_py()])
        return rows.append_column("offset", [offsets])

    schema = (
        StructType(pieces.schema.fields[:])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return pieces.groupBy(pool_id).applyInArrow(pack_pool, schema)


def pack_documents(
    documents: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Assign every piece from ``split_into_pieces`` to a sequence and offset. No token is dropped or duplicated."""
    return assign_to_sequences(
        split_into_pieces(documents, capacity, end_id, tokenizer_path), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence with ``token_ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
