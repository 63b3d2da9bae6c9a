"""DataFrame helpers for column transformations, unions and semi/anti joins."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.functions.text import PADDING_CHARS


def trim_column_names(names: Iterable[str]) -> list[str]:
    """Strip padding from column names. Raises if the results collide, ignoring case as Spark does."""
    trimmed = [name.strip(PADDING_CHARS) for name in names]
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, trimmed)).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"header names collide once trimmed: {duplicates}")
    return trimmed


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip the padding from every column name."""
    return df.toDF(*trim_column_names(df.columns))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, but prevent later filters from re-evaluating them.

    Predicate pushdown inlines an expression into every filter on its result, but cannot cross a generator.
    """
    values = F.explode(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
    computed = df.withColumn("_computed", values)
    return computed.withColumns(
        {name: F.col("_computed")[name] for name in columns}
    ).drop("_computed")


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Append the columns of ``schema`` that are missing from ``df`` as typed nulls."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.select(
        "*", *(F.lit(None).cast(field.dataType).alias(field.name) for field in missing)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_allow_missing(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different columns, filling missing columns with nulls."""
    if not dfs:
        raise ValueError("there is no table to take the columns from")
    schema = StructType(
        list({field.name: field for df in dfs for field in df.schema}.values())
    )
    return union_all(add_missing_columns(df, schema) for df in dfs)


def filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Semi-join ``df`` to ``other`` on ``keys`` with null-safe equality. Pass ``how="anti"`` for an anti join."""
    other_keys = other.select(*(F.col(key).alias(f"_wanted_{key}") for key in keys))
    return df.join(
        other_keys,
        [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys],
        how,
    )


def expand_step_columns(sequences: DataFrame, width: int) -> DataFrame:
    """Split ``step_sequence`` into columns ``step_1`` to ``step_<width>``.

    Shorter sequences are padded with nulls, and longer ones raise an error.
    """
    too_long_error = F.raise_error(
        F.lit(f"a step sequence has more than {width} steps")
    )
    steps = F.when(F.col("n_steps") > width, too_long_error).otherwise(
        F.split("step_sequence", ",")
    )
    return (
        sequences.withColumn("step_sequence", steps)
        .select(
            "*",
            *(F.get("step_sequence", i).alias(f"step_{i + 1}") for i in range(width)),
        )
        .drop("step_sequence", "n_steps")
    )
