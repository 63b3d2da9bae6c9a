"""Find the tasks that a question still requires and their topological order.

The start's ancestors are treated as completed. The required tasks are the goal and its ancestors,
excluding completed tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.graph.loading import TaskGraph
from waypost.operators.graph.paths import (
    join_on_start,
    find_distances_to_goals,
    find_shortest_paths_to_goals,
)
from waypost.operators.graph.questions import (
    PAIR_KEY,
    join_pair_results,
    filter_valid_questions,
    with_status,
)
from waypost.operators.graph.traversal import (
    build_bidirectional_edges,
    compute_longest_chain_lengths,
)
from waypost.operators.windows import with_rank
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import Lookup, lookup_join


def collect_search_goals(valid_questions: DataFrame) -> DataFrame:
    """Return every start and goal node as the ``goal`` of an ancestor search."""
    return valid_questions.select(F.explode(F.array(*PAIR_KEY)).alias("goal"))


def exclude_completed_tasks(
    valid_questions: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Return each pair's required nodes. ``lineage`` holds the distances to all nodes from ``collect_search_goals``."""
    ancestors = Lookup(lineage.select("goal", "node"), is_stored=True)
    goal_ancestors = ancestors.fan_out(
        valid_questions.select(*PAIR_KEY).distinct(), ["goal"]
    )
    start_ancestors = ancestors.renamed(goal="start").narrowed_to(
        valid_questions.select("start")
    )
    completed_nodes = start_ancestors.hinted.filter(F.col("node") != F.col("start"))
    return goal_ancestors.join(completed_nodes, ["start", "node"], "anti")


def _find_required_per_pair(graph: TaskGraph, valid_questions: DataFrame) -> DataFrame:
    return exclude_completed_tasks(
        valid_questions,
        find_distances_to_goals(collect_search_goals(valid_questions), graph),
    )


def find_required_edges(required_nodes: DataFrame, graph: TaskGraph) -> DataFrame:
    """For each pair, return the edges whose endpoints are both required."""
    incoming_edges = graph.edges.fan_out(
        required_nodes.withColumnRenamed("node", "dst"), ["dst"]
    )
    return incoming_edges.join(
        required_nodes.withColumnRenamed("node", "src"), [*PAIR_KEY, "src"], "semi"
    )


def find_required_tasks(graph: TaskGraph, questions: DataFrame) -> DataFrame:
    """Return ``question_id, task_id`` for every task that a valid question requires."""
    valid_questions = filter_valid_questions(graph, questions)
    return join_pair_results(
        valid_questions,
        graph.tasks.named(
            _find_required_per_pair(graph, valid_questions), task_id="node"
        ),
    )


def level_required(graph: TaskGraph, questions: DataFrame) -> DataFrame:
    """Return the required tasks with their topological ``task_level``.

    Tasks on the same level can run in parallel once all lower levels are complete. The level is null for
    a task in or downstream of a cycle among the required tasks.
    """
    valid_questions = filter_valid_questions(graph, questions)
    required_nodes = checkpoint(_find_required_per_pair(graph, valid_questions))
    chain_lengths = compute_longest_chain_lengths(
        Lookup(find_required_edges(required_nodes, graph))
    ).withColumn("has_prerequisite", F.lit(True))
    level = (
        F.when(F.col("has_prerequisite"), F.col("hops"))
        .otherwise(0)
        .alias("task_level")
    )
    levels = required_nodes.join(chain_lengths, [*PAIR_KEY, "node"], "left").select(
        *PAIR_KEY, "node", level
    )
    return join_pair_results(valid_questions, graph.tasks.named(levels, task_id="node"))


def blocked_questions(levels: DataFrame) -> DataFrame:
    """Count cycle-blocked tasks per question with no valid order, given the output of ``level_required``."""
    blocked_tasks = levels.filter(F.col("task_level").isNull())
    return blocked_tasks.groupBy("question_id").agg(
        F.count("*").alias("n_blocked_tasks")
    )


def assign_step_numbers(levels: DataFrame) -> DataFrame:
    """Assign a deterministic, 1-based ``step_no`` to the output of ``level_required``, dropping blocked questions."""
    runnable_tasks = lookup_join(
        levels, blocked_questions(levels), ["question_id"], "anti"
    )
    return with_rank(
        runnable_tasks, ["question_id"], ["task_level", "task_id"], "step_no"
    ).drop("task_level")


def compute_slack(graph: TaskGraph, questions: DataFrame) -> DataFrame:
    """Compute the earliest and latest level at which each required task can run without delaying the goal.

    Questions with a cycle among their required tasks produce no rows.
    """
    valid_questions = filter_valid_questions(graph, questions)
    required_nodes = checkpoint(_find_required_per_pair(graph, valid_questions))
    chain_lengths = required_nodes.unionByName(
        compute_longest_chain_lengths(
            build_bidirectional_edges(find_required_edges(required_nodes, graph))
        ),
        allowMissingColumns=True,
    )
    is_upstream = F.col("is_upstream")
    hops = F.col("hops")
    task_levels = checkpoint(
        chain_lengths.groupBy(*PAIR_KEY, "node").agg(
            F.max(F.when(~is_upstream, hops).otherwise(0)).alias("earliest_level"),
            F.max(F.when(is_upstream, hops).otherwise(0)).alias("hops_after"),
            F.bool_or(is_upstream.isNotNull() & hops.isNull()).alias("is_blocked"),
        )
    )
    critical_path_lengths = task_levels.groupBy(*PAIR_KEY).agg(
        F.max("earliest_level").alias("span"),
        F.bool_or("is_blocked").alias("has_cycle"),
    )
    latest_level = F.col("span") - F.col("hops_after")
    task_slack = lookup_join(
        task_levels, critical_path_lengths.filter(~F.col("has_cycle")), PAIR_KEY
    ).select(
        *PAIR_KEY,
        "node",
        "earliest_level",
        latest_level.alias("latest_level"),
        (latest_level - F.col("earliest_level")).alias("slack")
    )
    return join_pair_results(
        valid_questions, graph.tasks.named(task_slack, task_id="node")
    )


def answer_questions(graph: TaskGraph, questions: DataFrame) -> DataFrame:
    """Return one row per question with its ``status``, one shortest path, and the number of required tasks."""
    valid_questions = filter_valid_questions(graph, questions)
    pairs = valid_questions.select(*PAIR_KEY).distinct()
    lineage = find_shortest_paths_to_goals(collect_search_goals(valid_questions), graph)
    path_nodes = join_on_start(lineage, pairs).select(
        *PAIR_KEY, "hops", F.posexplode("path").alias("stop_no", "node")
    )
    task_path = F.array_join(
        F.sort_array(F.collect_list(F.struct("stop_no", "task_id")))["task_id"], ","
    )
    shortest_paths = (
        graph.tasks.named(path_nodes, task_id="node")
        .groupBy(*PAIR_KEY, "hops")
        .agg(task_path.alias("task_path"))
    )
    required_counts = (
        exclude_completed_tasks(valid_questions, lineage)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n_required"))
    )
    pair_results = (
        pairs.join(shortest_paths, PAIR_KEY, "left")
        .join(required_counts, PAIR_KEY, "left")
        .fillna(0, ["n_required"])
    )
    return with_status(questions, valid_questions, pair_results)
