"""Count the runnable step sequences of a path without enumerating them.

Only a task's first occurrence matters, and it falls in the same stop in every sequence of a path.
An edge between different stops is therefore satisfied by all sequences or by none, and edges
within a stop constrain only the orderings of that stop.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.orderings import factorial
from waypost.operators.graph.loading import TaskGraph
from waypost.operators.graph.paths import find_distances_to_goals, enumerate_paths
from waypost.operators.graph.questions import (
    PAIR_KEY,
    join_pair_results,
    filter_valid_questions,
)
from waypost.operators.graph.requirements import (
    collect_search_goals,
    exclude_completed_tasks,
)
from waypost.operators.graph.sequences import (
    PATH,
    assign_path_numbers,
    build_path_steps,
)
from waypost.operators.graph.valid_orders import count_valid_orders
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import lookup_join

_STOP_KEY = ["path_no", "stop_no"]


def audit_sequences(graph: TaskGraph, questions: DataFrame) -> DataFrame:
    """Compute ``n_sequences``, ``n_missing_tasks`` and ``n_runnable`` per question and shortest path.

    A sequence is runnable if it contains every required task, each first occurring after its required
    prerequisites. Sequence counts are doubles, are never null, and overflow to infinity.
    """
    valid_questions = filter_valid_questions(graph, questions)
    goal_distances = find_distances_to_goals(
        collect_search_goals(valid_questions), graph
    )
    required_tasks = checkpoint(
        exclude_completed_tasks(valid_questions, goal_distances)
    )
    paths = assign_path_numbers(enumerate_paths(graph, valid_questions, goal_distances))
    steps = checkpoint(build_path_steps(graph, paths, ["path_no", *PAIR_KEY]))
    first_occurrences = steps.join(required_tasks, [*PAIR_KEY, "node"], "semi").groupBy(
        "path_no", "node"
    )
    first_occurrences = checkpoint(
        first_occurrences.agg(F.min("stop_no").alias("stop_no"))
    )
    stops = checkpoint(steps.groupBy(*_STOP_KEY).agg(F.count("*").alias("n_tasks")))
    missing_counts = checkpoint(
        _count_missing_tasks(paths, first_occurrences, required_tasks)
    )

    complete_path_tasks = lookup_join(
        first_occurrences,
        missing_counts.filter(F.col("n_missing_tasks") == 0).select("path_no"),
        ["path_no"],
        "semi",
    )
    n_permutations = factorial(F.col("n_tasks"))
    n_runnable = F.when(
        (F.col("n_missing_tasks") > 0) | (F.min("n_valid") == 0), 0.0
    ).otherwise(F.product(F.coalesce("n_valid", n_permutations)))
    audited = (
        stops.join(
            _find_constrained_stops(graph, complete_path_tasks, stops),
            _STOP_KEY,
            "left",
        )
        .join(missing_counts, "path_no")
        .groupBy(*missing_counts.columns)
        .agg(
            F.product(n_permutations).alias("n_sequences"),
            n_runnable.alias("n_runnable"),
        )
        .join(paths, "path_no")
    )
    return join_pair_results(
        valid_questions,
        audited.select(*PATH, "n_sequences", "n_missing_tasks", "n_runnable"),
    )


def _count_missing_tasks(
    paths: DataFrame, first_occurrences: DataFrame, required_tasks: DataFrame
) -> DataFrame:
    present_counts = first_occurrences.groupBy("path_no").agg(
        F.count("*").alias("n_present")
    )
    path_counts = paths.join(
        required_tasks.groupBy(*PAIR_KEY).count(), PAIR_KEY, "left"
    ).join(present_counts, "path_no", "left")
    return path_counts.select(
        "path_no",
        (F.zeroifnull("count") - F.zeroifnull("n_present")).alias("n_missing_tasks"),
    )


def _find_constrained_stops(
    graph: TaskGraph, first_occurrences: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return stops with an incoming edge from the same or a later stop, with their valid ordering count ``n_valid``.

    Orderings are counted once per distinct stop size and edge set, however many paths share them.
    """

    @F.arrow_udf("double")
    def count_valid_orders_udf(sizes: pa.Array, edge_sets: pa.Array) -> pa.Array:
        return pa.array(
            map(count_valid_orders, sizes.to_pylist(), edge_sets.to_pylist()),
            pa.float64(),
        )

    targets = first_occurrences.withColumnRenamed("node", "dst")
    incoming_edges = graph.edges.narrowed_to(targets.select("dst")).fan_out(
        targets, ["dst"]
    )
    edges = incoming_edges.join(
        first_occurrences.withColumnsRenamed({"node": "src", "stop_no": "src_stop"}),
        ["path_no", "src"],
    )
    is_backward = F.col("src_stop") > F.col("stop_no")
    intra_stop_edges = F.sort_array(
        F.collect_list(F.when(~is_backward, F.array("src", "dst")))
    )
    constrained = edges.filter(F.col("src_stop") >= F.col("stop_no")).groupBy(
        *_STOP_KEY
    )
    constrained = constrained.agg(
        F.bool_or(is_backward).alias("is_broken"), intra_stop_edges.alias("edges")
    )
    constrained = checkpoint(constrained.join(stops, _STOP_KEY))

    subgraph_key = ["n_tasks", "edges"]
    order_counts = (
        constrained.filter("NOT is_broken")
        .select(*subgraph_key)
        .distinct()
        .withColumn("n_valid", count_valid_orders_udf(*subgraph_key))
    )
    n_valid = (
        F.when(F.col("is_broken"), 0.0).otherwise(F.col("n_valid")).alias("n_valid")
    )
    return lookup_join(constrained, order_counts, subgraph_key, "left").select(
        *_STOP_KEY, n_valid
    )
