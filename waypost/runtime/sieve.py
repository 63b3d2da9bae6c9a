"""Bloom filter for pruning rows that cannot match before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast table at this many rows of two longs (32 MB).
_N_SLOTS = 1 << 21
# The low bits of a hash select a 64-bit slot; the six bits at each of these offsets select a bit to set in it.
_BIT_SHIFTS = (24, 30, 36)
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in _BIT_SHIFTS
)


class BloomFilter:
    """A Bloom filter over the ``keys`` of a table, applied with a broadcast join. Null is treated as a regular key.

    More keys raise the false positive rate, but the filter's size stays bounded and it has no false negatives.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._types = table.select(*keys).dtypes
        self._slots = (
            self._hashed(table)
            .groupBy("_slot")
            .agg(F.bit_or(F.expr(_MASK)).alias("_bits"))
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys may be in the table, including false positives."""
        return self._sift(df, True)

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are definitely not in the table (the complement of ``possible``)."""
        return self._sift(df, False)

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", F.xxhash64(*self._keys))
        return hashed_df.withColumn("_slot", F.col("_hash").bitwiseAND(_N_SLOTS - 1))

    def _sift(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        if df.select(*self._keys).dtypes != self._types:
            # Equal values of different types hash differently, so no row can be ruled out.
            return df.filter(F.lit(keep_matches))
        might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(
            F.expr(_MASK)
        ) == F.expr(_MASK)
        joined_df = self._hashed(df).join(F.broadcast(self._slots), "_slot", "left")
        return joined_df.filter(might_contain == keep_matches).drop(
            "_slot", "_hash", "_bits"
        )
