"""A fixed-size Bloom filter with vectorized numpy lookups for use inside Spark tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_SLOTS = 1 << 20
# The low bits of a hash select its 64-bit slot. The six bits at each of these offsets select a bit to set in it.
_BIT_SHIFTS = (24, 30, 36)


class BloomFilter:
    """An 8 MB broadcast Bloom filter, built by Spark from the BIGINT hashes in ``column``.

    Apply it before a join to avoid shuffling rows that cannot match. More hashes raise the false positive rate,
    but the size stays fixed and there are no false negatives.
    """

    def __init__(self, hashes_df: DataFrame, column: str):
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_slot = hashes_df.groupBy(F.col(column).bitwiseAND(N_SLOTS - 1).alias("slot"))
        slot_masks = by_slot.agg(F.bit_or(F.expr(bitmask_sql)).alias("bits")).toArrow()
        slots = np.zeros(N_SLOTS, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        self._slots = hashes_df.sparkSession.sparkContext.broadcast(slots)

    def positions_in(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the filter."""
        slots = self._slots.value.take(hashes & (len(self._slots.value) - 1))
        positions = np.flatnonzero(slots != 0)
        for shift in _BIT_SHIFTS:
            positions = positions[
                (slots[positions] >> (hashes[positions] >> shift & 63)) & 1 == 1
            ]
        return positions
