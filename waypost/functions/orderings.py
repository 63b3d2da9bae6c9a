"""Column expressions for counting and generating permutations of small arrays."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 171! overflows a double.
_FACTORIALS = (
    "array(" + ", ".join(f"{float(math.factorial(n))!r}D" for n in range(171)) + ")"
)


def factorial(n: Column) -> Column:
    """Return ``n!`` as a DOUBLE, or infinity on overflow."""
    return F.when(n > 170, math.inf).otherwise(
        F.get(F.expr(_FACTORIALS), n.cast("int"))
    )


def orderings(items: Column) -> Column:
    """Return all permutations of a short string array as comma-separated strings. All n! are held in one row."""

    def insert_at_each_position(permutation: Column, item: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(permutation) + 1),
            lambda pos: F.array_insert(permutation, pos, item),
        )

    return F.aggregate(
        items,
        F.array(F.array()).cast("array<array<string>>"),
        lambda acc, item: F.flatten(
            F.transform(
                acc, lambda permutation: insert_at_each_position(permutation, item)
            )
        ),
        lambda permutations: F.transform(
            permutations, lambda permutation: F.array_join(permutation, ",")
        ),
    )
