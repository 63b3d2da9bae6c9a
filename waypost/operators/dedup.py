"""Record deduplication.

Deduplication uses aggregations, so partial aggregation reduces a record with millions of duplicates to one
row per task before the shuffle. The smallest id is always kept, which makes results independent of row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

from waypost.functions.geo import POSITION_COLUMNS, parse_position
from waypost.functions.text import column_named
from waypost.runtime.sieve import BloomFilter

FINGERPRINT_COLUMN = "_fingerprint"


def content_columns(df: DataFrame, id_column: str) -> list[Column]:
    """Return all columns except the id, sorted by name so that the schema order does not matter."""
    return [column_named(name) for name in sorted(df.columns) if name != id_column]


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.when(
            value.isNotNull(),
            _concat_length_prefixed(
                *(
                    _cast_to_string(value[field.name], field.dataType)
                    for field in data_type
                )
            ),
        )
    if isinstance(data_type, ArrayType):
        return F.array_join(
            F.transform(
                value,
                lambda item: _concat_length_prefixed(
                    _cast_to_string(item, data_type.elementType)
                ),
            ),
            ",",
        )
    return (
        F.unix_micros(value) if isinstance(data_type, TimestampType) else value
    ).cast("string")


def _concat_length_prefixed(*values: Column) -> Column:
    """Concatenate strings unambiguously by prefixing each with its byte length. Null is encoded as a dash."""
    lengths = (
        F.coalesce(F.octet_length(value).cast("string"), F.lit("-")) for value in values
    )
    return F.concat_ws(",", *(part for pair in zip(lengths, values) for part in pair))


def fingerprint(df: DataFrame, *excluded_columns: str) -> dict[str, Column]:
    """Map ``FINGERPRINT_COLUMN`` to a hash of all non-excluded columns. SHA-256 prevents crafted collisions."""
    names = sorted({*df.columns} - {*excluded_columns})
    values = (
        _cast_to_string(column_named(name), df.schema[name].dataType) for name in names
    )
    return {FINGERPRINT_COLUMN: F.unhex(F.sha2(_concat_length_prefixed(*values), 256))}


def fingerprint_agg(value: Column) -> Column:
    """Fingerprint a set of distinct strings without collecting it, by summing three 60-bit slices of each SHA-256."""
    hash_slices = (
        F.conv(F.substring(F.sha2(value, 256), start, 15), 16, 10)
        for start in (1, 16, 31)
    )
    return F.concat_ws(
        " ", *(F.sum(hash_slice.cast("decimal(19, 0)")) for hash_slice in hash_slices)
    )


def _count(name: str | None) -> list[Column]:
    return [F.count("*").alias(name)] if name else []


def deduplicate_by_content(
    df: DataFrame, id_column: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate rows on all columns except the id, optionally adding the group size as ``count_as``."""
    deduplicated = df.groupBy(*content_columns(df, id_column)).agg(
        F.min(id_column).alias(id_column), *_count(count_as)
    )
    return deduplicated.select(
        *map(column_named, df.columns), *([count_as] if count_as else [])
    )


def deduplicate_by_key(
    df: DataFrame, id_column: str, keys: Sequence[Column]
) -> DataFrame:
    """Keep the row with the smallest id for each value of ``keys``, adding the group size as ``n_rows``."""
    keyed = df.select(
        *(key.alias(f"key_{i}") for i, key in enumerate(keys)),
        F.struct("*").alias("row"),
    )
    return (
        keyed.groupBy(*keyed.columns[:-1])
        .agg(
            F.min_by("row", F.col("row")[id_column]).alias("row"),
            F.count("*").alias("n_rows"),
        )
        .select("row.*", "n_rows")
    )


def deduplicate_requests(requests: DataFrame, sift: bool = False) -> DataFrame:
    """Remove duplicate requests, whether logged under the same id or a different one.

    With ``sift``, the input is scanned three times and a Bloom filter limits the full-row shuffle to possible duplicates.
    """
    if not sift:
        return deduplicate_by_content(requests, "request_id")
    hashed = requests.withColumn(
        "_content", F.xxhash64(*content_columns(requests, "request_id"))
    )
    duplicate_filter = BloomFilter(
        hashed.groupBy("_content").count().filter(F.col("count") > 1), ["_content"]
    )
    deduplicated = deduplicate_by_content(
        duplicate_filter.possible(hashed).drop("_content"), "request_id"
    )
    return duplicate_filter.impossible(hashed).drop("_content").union(deduplicated)


def prepare_request_points(
    requests: DataFrame, *text_columns: str, count_as: str | None = None
) -> DataFrame:
    """Return deduplicated requests with ``request_id, ts, device_id``, the parsed position and ``text_columns``.

    This is the first step of every job that does not pass the raw text columns downstream. Duplicates are
    detected by fingerprint, so a few fixed-width values are shuffled instead of the whole row.
    """
    passthrough_columns = *text_columns, "ts", "device_id"
    fingerprint_column = fingerprint(requests, "request_id", *passthrough_columns)
    aggregates = [F.min(name).alias(name) for name in ("request_id", *POSITION_COLUMNS)]
    grouped = requests.withColumns({**fingerprint_column, **parse_position()}).groupBy(
        *fingerprint_column, *passthrough_columns
    )
    output_columns = (
        *text_columns,
        "request_id",
        "ts",
        "device_id",
        *POSITION_COLUMNS,
        *([count_as] if count_as else []),
    )
    return grouped.agg(*aggregates, *_count(count_as)).select(*output_columns)
