"""Join strategies that preserve parallelism when join keys are skewed."""

import copy
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from waypost.functions.text import column_named
from waypost.runtime.checkpoints import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_aggregate,
)
from waypost.runtime.sieve import BloomFilter

BROADCAST_BYTES = 32 << 20
ROWS_PER_TASK = 2_000_000
_SAMPLED_PER_TASK = 200
# Any keys beyond this limit hold under 0.01% of the rows each, and are joined without salting.
_MAX_SALTED_KEYS = 10_000
_MIN_TASKS, _MAX_TASKS = 8, 200_000
# Grid cells per task in a fan-out join; several per task let hash partitioning balance the load.
_CELLS_PER_TASK = 8


def get_partition_count(n_rows: float, rows_per_partition: int) -> int:
    """Return the partition count to use ahead of a fan-out, which adaptive query execution (AQE) cannot predict."""
    return min(max(math.ceil(n_rows / rows_per_partition), 1), _MAX_TASKS)


def _get_parallelism(df: DataFrame) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, _MIN_TASKS)


def repartition_across_cores(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition ``rows`` across the whole cluster ahead of a fan-out of unknown size."""
    return rows.repartition(_get_parallelism(rows), *by)


def _row_hash(rows: DataFrame, *extra_cols: Column) -> Column:
    return F.xxhash64(
        *extra_cols,
        *(column_named(name) for name, dtype in rows.dtypes if "map<" not in dtype),
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        size = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    elif isinstance(kind, StructType):
        size = sum(_estimate_bytes(value[field.name], field.dataType) for field in kind)
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(0)) + 8


class Lookup:
    """A lookup table whose size determines the join strategy. It is checkpointed unless ``is_stored`` is set."""

    def __init__(self, table: DataFrame, is_stored: bool = False):
        n_bytes = F.sum(
            sum(
                _estimate_bytes(F.col(field.name), field.dataType)
                for field in table.schema
            )
        )
        if is_stored:
            self.table = table
            metrics = table.agg(
                F.count("*").alias("n_rows"), n_bytes.alias("n_bytes")
            ).first()
        else:
            self.table, metrics = checkpoint_and_aggregate(
                table, n_rows=F.count("*"), n_bytes=n_bytes
            )
        self.n_rows = metrics["n_rows"]
        self.is_small = (metrics["n_bytes"] or 0) <= BROADCAST_BYTES

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small. Otherwise skew handling is left to AQE."""
        return F.broadcast(self.table) if self.is_small else self.table

    def renamed(self, **new_names: str) -> "Lookup":
        """Return a copy with the given columns renamed, backed by the same checkpoint."""
        renamed_lookup = copy.copy(self)
        renamed_lookup.table = self.table.toDF(
            *(new_names.get(name, name) for name in self.table.columns)
        )
        return renamed_lookup

    def narrowed_to(self, keys: DataFrame) -> "Lookup":
        """Prune a large table with a Bloom filter on ``keys`` and re-estimate its size. All matching rows are kept."""
        return (
            self
            if self.is_small
            else Lookup(BloomFilter(keys, keys.columns).possible(self.table))
        )

    def join_to(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the table, using a broadcast join if the table is small and a salted join otherwise."""
        if self.is_small:
            return rows.join(self.hinted, list(on), how)
        return salted_join(rows, self.table, on, how)

    def fan_out(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner join distinct ``rows`` to the table, distributing output that may be far larger than either side.

        AQE sizes tasks by their input, so it would leave a key's entire cross product to a single task.
        """
        if self.is_small:
            return repartition_across_cores(rows, _row_hash(rows)).join(
                self.hinted, list(on)
            )
        return _grid_join(checkpoint(rows), self.table, list(on))


def _grid_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Join by splitting each hot key's cross product into a grid, replicating records along one grid row or column."""
    n_left = F.col("_n_left").cast("double")
    n_right = F.col("_n_right")
    counts_df = (
        left.groupBy(*on)
        .count()
        .toDF(*on, "_n_left")
        .join(right.groupBy(*on).count().toDF(*on, "_n_right"), on)
    )
    counts_df, metrics = checkpoint_and_aggregate(
        counts_df, n_joined=F.zeroifnull(F.sum(n_left * n_right))
    )
    n_partitions = max(
        _get_parallelism(left), get_partition_count(metrics["n_joined"], ROWS_PER_TASK)
    )
    n_cells = F.ceil(
        n_left
        * n_right
        / max(metrics["n_joined"] / (n_partitions * _CELLS_PER_TASK), 1)
    )
    n_grid_rows = F.least(F.ceil(F.sqrt(n_cells * n_left / n_right)), n_cells)
    # Each of these keys fills more than one cell, so the total cell count bounds the size of the broadcast.
    grids_df = counts_df.filter(n_cells > 1).select(
        *on,
        n_grid_rows.alias("_lines"),
        F.ceil(n_cells / n_grid_rows).alias("_columns"),
    )

    def partition_by_cell(
        df: DataFrame, salt_col: str, replicate_col: str
    ) -> DataFrame:
        df = df.join(F.broadcast(grids_df), on, "left").fillna(
            1, [salt_col, replicate_col]
        )
        df = df.withColumn(salt_col, F.pmod(_row_hash(df), F.col(salt_col)))
        df = df.withColumn(
            replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        )
        return df.repartition(n_partitions, *grids_df.columns)

    joined_df = partition_by_cell(left, "_lines", "_columns").join(
        partition_by_cell(right, "_columns", "_lines"), grids_df.columns
    )
    return joined_df.drop("_lines", "_columns")


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a lookup ``table`` that is used only once."""
    return Lookup(table).join_to(rows, on, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys in ``rows`` to spread them across tasks."""
    return HotKeys(rows, on).join(rows, table, how)


class HotKeys:
    """The skewed join keys in ``rows``, each assigned one salt value per ``rows_per_salt`` rows.

    Sampling only sets the number of salts per key; every row is joined. Without hot keys, no ``_salt`` is added.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], rows_per_salt: int | None = None
    ):
        rows_per_salt = rows_per_salt or ROWS_PER_TASK
        self._on = list(on)
        self._types = [rows.schema[name].dataType for name in on]
        self._hot_keys, n_hot_keys = checkpoint_and_count(
            rows.select(*on)
            .sample(min(1.0, _SAMPLED_PER_TASK / rows_per_salt), seed=0)
            .groupBy(self._key(on).alias("_key"))
            .agg(
                F.ceil(F.count("*") / min(_SAMPLED_PER_TASK, rows_per_salt))
                .cast("int")
                .alias("_n_salts")
            )
            .filter(F.col("_n_salts") > 1)
            .orderBy(F.desc("_n_salts"), "_key")
            .limit(_MAX_SALTED_KEYS)
        )
        self.salt_columns = ["_salt"] if n_hot_keys else []

    def dealt(
        self, rows: DataFrame, salt_source: Column, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Salt each row with ``salt_source`` modulo its key's salt count. ``on`` overrides the key columns."""
        salt = F.coalesce(F.pmod(salt_source, F.col("_n_salts")).cast("int"), F.lit(0))
        return self._with_salt(rows, salt, on or self._on)

    def copied(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = F.sequence(F.lit(0), F.coalesce("_n_salts", F.lit(1)) - 1)
        return self._with_salt(table, F.explode(salts), self._on)

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Run a shuffle join that salts ``rows`` and replicates ``table``.

        The salt is a hash of ``spread_by``, or else of the whole row and its partition id, which splits both a key
        concentrated in one partition and identical rows across many. Either salt is deterministic on task retry.
        """
        salt_source = (
            F.hash(spread_by) if spread_by else _row_hash(rows, F.spark_partition_id())
        )
        joined_df = self.dealt(rows, salt_source).join(
            self.copied(table), [*self._on, *self.salt_columns], how
        )
        return joined_df.drop("_salt")

    def _key(self, on: Sequence[str]) -> Column:
        return F.xxhash64(
            *(F.col(name).try_cast(dtype) for name, dtype in zip(on, self._types))
        )

    def _with_salt(self, df: DataFrame, salt: Column, on: Sequence[str]) -> DataFrame:
        if not self.salt_columns:
            return df
        joined_df = df.withColumn("_key", self._key(on)).join(
            F.broadcast(self._hot_keys), "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_n_salts")
