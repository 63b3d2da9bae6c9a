"""Window functions for groups that are too large for one task.

Range partitioning splits the ordered rows into buckets of roughly equal size, so a large group spans many
buckets. The window runs per bucket, and one row per group and bucket carries state across bucket boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.runtime.checkpoints import checkpoint


def _assign_range_buckets(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` and add the partition id as ``_bucket``.

    The range boundaries are sampled, so ``df`` is read twice and the result is checkpointed to keep them stable.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_bucket", F.spark_partition_id())
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add each row's rank within its group as the BIGINT ``output_col``. The rank is global if ``by`` is empty."""
    keys = [*by, "_bucket"]
    bucketed = _assign_range_buckets(df, *by, *order_by)
    running_count = F.sum("count").over(Window.partitionBy(*by).orderBy("_bucket"))
    offsets = (
        bucketed.groupBy(*keys)
        .count()
        .select(
            F.struct(*keys).alias("_of"),
            (running_count - F.col("count")).alias("_skip"),
        )
    )
    rank = F.col("_skip") + F.rank().over(Window.partitionBy("_of").orderBy(*order_by))
    return (
        bucketed.withColumn("_of", F.struct(*keys))
        .join(offsets, "_of")
        .select(*df.columns, rank.alias(output_col))
    )


def with_next_value(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the next ``value_col`` in the row's group in ascending order, or null for the last row."""
    bucketed = _assign_range_buckets(df, *by, value_col)
    # Copy each bucket's first value into the previous bucket so that lead() works across bucket boundaries.
    boundary_rows = (
        bucketed.groupBy(*by, "_bucket")
        .agg(F.min(value_col).alias(value_col))
        .withColumn(
            "_bucket", F.lag("_bucket").over(Window.partitionBy(*by).orderBy("_bucket"))
        )
        .filter(F.col("_bucket").isNotNull())
        .withColumn("_is_lent", F.lit(True))
    )
    return (
        bucketed.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.lead(value_col).over(
                Window.partitionBy(*by, "_bucket").orderBy(value_col)
            ),
        )
        .filter(F.col("_is_lent").isNull())
        .drop("_bucket", "_is_lent")
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``output_col``.

    Spark applies the group limit within each task before the shuffle.
    """
    return df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(F.col(output_col) <= n)
