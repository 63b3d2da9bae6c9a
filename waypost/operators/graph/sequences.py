"""Enumerate the step sequences of shortest paths.

A step sequence lists a permutation of the direct prerequisites of each path node after the start, then
the goal. A path's sequence count is the product of the factorials of those prerequisite counts, so a
single path can dominate the output. To avoid skew, the work is split into *blocks* of bounded size, which
are repartitioned before they are expanded. A block is an array of task ``groups`` and represents the
Cartesian product of the groups' permutations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.orderings import factorial, orderings
from waypost.operators.graph.loading import TaskGraph
from waypost.operators.graph.paths import (
    RowLimitExceededError,
    find_distances_to_goals,
    enumerate_paths,
)
from waypost.operators.graph.questions import (
    PAIR_KEY,
    join_pair_results,
    filter_valid_questions,
)
from waypost.operators.reshape import expand_step_columns
from waypost.runtime.checkpoints import (
    checkpoint,
    checkpoint_and_aggregate,
    release_checkpoints,
)
from waypost.runtime.skew import get_partition_count

PATH = [*PAIR_KEY, "task_path"]
SEQUENCES_PER_BLOCK = 10_000
_SEQUENCES_PER_TASK = 2_000_000
_MAX_ROW_COUNT = 2**63 - 1


def assign_path_numbers(paths: DataFrame) -> DataFrame:
    """Checkpoint the output of ``enumerate_paths`` with ``path_no``, a surrogate key for the path string."""
    return checkpoint(
        paths.select(
            *PATH,
            "n_questions",
            "path",
            F.monotonically_increasing_id().alias("path_no"),
        )
    )


def _explode_stops(paths: DataFrame) -> DataFrame:
    path_nodes = paths.select("*", F.posexplode("path").alias("stop_no", "dst")).drop(
        "path"
    )
    return path_nodes.filter(F.col("stop_no") > 0)


def build_path_steps(
    graph: TaskGraph,
    paths: DataFrame,
    keep_columns: Sequence[str] = (*PATH, "n_questions"),
) -> DataFrame:
    """Return each ``node`` in a path's sequences, with its dependent's ``stop_no`` and the path's ``keep_columns``.

    The goal is appended last, with a ``stop_no`` of its own.
    """
    path_nodes = _explode_stops(paths.select(*keep_columns, "path"))
    prerequisite_steps = (
        graph.edges.narrowed_to(path_nodes.select("dst"))
        .renamed(src="node")
        .fan_out(path_nodes, ["dst"])
        .drop("dst")
    )
    goal_steps = paths.withColumns({"stop_no": F.size("path"), "node": F.col("goal")})
    return prerequisite_steps.unionByName(
        goal_steps.select(*prerequisite_steps.columns)
    )


def list_sequences(
    graph: TaskGraph, questions: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return ``question_id, task_path, step_sequence, n_steps`` for every step sequence of every shortest path.

    Raises ``RowLimitExceededError`` before generating any sequences if the result would exceed ``max_rows``.
    """
    return _build_sequences_with_width(graph, questions, max_rows)[0]


def sequence_table(
    graph: TaskGraph, questions: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return the rows of ``list_sequences`` in wide format, with one column per step of the longest sequence."""
    return expand_step_columns(*_build_sequences_with_width(graph, questions, max_rows))


def _build_sequences_with_width(
    graph: TaskGraph, questions: DataFrame, max_rows: int | None
) -> tuple[DataFrame, int]:
    valid_questions = filter_valid_questions(graph, questions)
    paths = assign_path_numbers(
        enumerate_paths(
            graph,
            valid_questions,
            find_distances_to_goals(valid_questions, graph),
            max_rows=max_rows,
        )
    )
    steps = checkpoint(
        graph.tasks.few_named(
            build_path_steps(graph, paths, ["path_no", "n_questions"]), task_id="node"
        )
    )
    n_rows, width = _compute_output_size(
        steps, ["path_no"], F.max("n_questions"), max_rows
    )
    blocks = _blocks(steps, ["path_no"]).join(paths.select("path_no", *PATH), "path_no")
    blocks = join_pair_results(valid_questions, blocks.drop("path_no"))
    return (
        _expand_blocks(blocks, n_rows).select(
            "question_id", "task_path", "step_sequence", "n_steps"
        ),
        width,
    )


def enumerate_prerequisite_orderings(
    graph: TaskGraph, questions: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return ``task_id, ordering`` for every permutation of the direct prerequisites of each shortest-path node.

    Each path's start node is excluded.
    """
    valid_questions = filter_valid_questions(graph, questions)
    path_nodes = _explode_stops(
        enumerate_paths(
            graph, valid_questions, find_distances_to_goals(valid_questions, graph)
        )
    ).select("dst", F.lit(1).alias("stop_no"))
    incoming_edges = graph.edges.narrowed_to(path_nodes.select("dst")).join_to(
        path_nodes.distinct(), ["dst"]
    )
    steps = checkpoint(graph.tasks.few_named(incoming_edges, task_id="src"))
    n_rows, _ = _compute_output_size(steps, ["dst"], F.lit(1), max_rows)
    sequences = _expand_blocks(
        graph.tasks.few_named(_blocks(steps, ["dst"]), task_id="dst"), n_rows
    )
    return sequences.select("task_id", F.col("step_sequence").alias("ordering"))


def _compute_output_size(
    steps: DataFrame, key_columns: list[str], multiplicity: Column, max_rows: int | None
) -> tuple[float, int]:
    """Return the sequence count and maximum sequence length without enumerating, raising if over the row limit."""
    groups = steps.groupBy(*key_columns, "stop_no").agg(
        F.count("*").alias("size"), multiplicity.alias("repeats")
    )
    n_sequences = F.product(factorial(F.col("size"))) * F.max("repeats")
    sizes_per_key = groups.groupBy(*key_columns).agg(
        n_sequences.alias("n_rows"), F.sum("size").alias("width")
    )
    n_rows, width = (
        value or 0
        for value in sizes_per_key.agg(F.sum("n_rows"), F.max("width")).first()
    )
    limit = _MAX_ROW_COUNT if max_rows is None else min(max_rows, _MAX_ROW_COUNT)
    if n_rows > limit:
        raise RowLimitExceededError(
            f"the listing would have {n_rows:.0f} rows, but the limit is {limit}"
        )
    return n_rows, width


def _blocks(steps: DataFrame, key_columns: list[str]) -> DataFrame:
    """Split each key's sequences into disjoint blocks. The earlier size check ensures no group has over 20 tasks."""
    groups = steps.groupBy(*key_columns, "stop_no").agg(
        F.sort_array(F.collect_list("task_id")).alias("tasks")
    )
    blocks = groups.groupBy(*key_columns).agg(
        F.sort_array(F.collect_list(F.struct("stop_no", "tasks")))["tasks"].alias(
            "groups"
        ),
        F.product(factorial(F.size("tasks"))).alias("n_sequences"),
    )
    n_large = F.count_if(F.col("n_sequences") > SEQUENCES_PER_BLOCK)
    blocks, metrics = checkpoint_and_aggregate(blocks, n_large=n_large)
    while metrics["n_large"]:
        previous_blocks = blocks
        blocks, metrics = checkpoint_and_aggregate(
            _split_large_blocks(_split_large_blocks(blocks)), n_large=n_large
        )
        release_checkpoints(previous_blocks)
    return blocks


def _split_large_blocks(blocks: DataFrame) -> DataFrame:
    """Split each oversized block into one block per possible first task of its largest group."""
    group_sizes = F.transform("groups", lambda group: F.size(group))
    split_position = F.col("at")
    first_task = F.col("leader")
    n_sequences = F.col("n_sequences")
    largest_group = F.element_at("groups", split_position)
    split_groups = F.concat(
        F.slice("groups", 1, split_position - 1),
        F.array(F.array(first_task), F.array_remove(largest_group, first_task)),
        F.slice("groups", split_position + 1, F.size("groups")),
    )
    return (
        blocks.withColumn(
            "at", F.array_position(group_sizes, F.array_max(group_sizes)).cast("int")
        )
        .withColumn(
            "leader",
            F.explode_outer(F.when(n_sequences > SEQUENCES_PER_BLOCK, largest_group)),
        )
        .withColumns(
            {
                "groups": F.when(first_task.isNull(), F.col("groups")).otherwise(
                    split_groups
                ),
                "n_sequences": F.when(first_task.isNull(), n_sequences).otherwise(
                    n_sequences / F.size(largest_group)
                ),
            }
        )
        .drop("at", "leader")
    )


def _expand_blocks(blocks: DataFrame, n_rows: float) -> DataFrame:
    def cross_concat(prefixes: Column, suffixes: Column) -> Column:
        return F.flatten(
            F.transform(
                prefixes,
                lambda prefix: F.transform(
                    suffixes, lambda suffix: F.concat_ws(",", prefix, suffix)
                ),
            )
        )

    sequences = F.aggregate(
        F.transform("groups", orderings),
        F.array(F.lit(None).cast("string")),
        cross_concat,
    )
    n_partitions = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        get_partition_count(n_rows, _SEQUENCES_PER_TASK),
    )
    repartitioned_blocks = blocks.repartition(n_partitions, *blocks.columns).withColumn(
        "n_steps", F.size(F.flatten("groups"))
    )
    return repartitioned_blocks.withColumn("step_sequence", F.explode(sequences))
