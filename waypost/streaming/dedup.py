"""Streaming deduplication."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.dedup import FINGERPRINT_COLUMN, fingerprint


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each value of the non-null ``key``.

    Spark's streaming ``dropDuplicates`` shuffles every row, so a hot key would skew one task.
    Deduplicating each Arrow batch first leaves at most one row per key in each batch of ten thousand
    rows. Only the key column is sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pa.array(~keys.to_pandas().duplicated())

    return stream.where(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests by content, ignoring ``request_id``, and select ``columns`` from the first to arrive."""
    fingerprinted = requests.withColumns(fingerprint(requests, "request_id"))
    return deduplicate_by_key(
        fingerprinted.select(FINGERPRINT_COLUMN, *columns), FINGERPRINT_COLUMN
    ).drop(FINGERPRINT_COLUMN)
