"""Path and scheduling queries over the task graph for each question, i.e. each (start, goal) pair of tasks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from waypost.operators.graph import paths, requirements, sequences
from waypost.operators.graph.audit import audit_sequences
from waypost.plans.inputs import write_outputs, load_graph_and_questions
from waypost.runtime.checkpoints import checkpoint

logger = logging.getLogger(__name__)


def shortest_task_paths(
    spark: SparkSession, data_dir: str, max_rows: int | None = None
) -> DataFrame:
    """Return all shortest paths, by edge count, from each question's start to its goal."""
    return paths.list_paths(
        *load_graph_and_questions(spark, data_dir), max_rows=max_rows
    ).drop("is_shortest")


def all_task_paths(
    spark: SparkSession, data_dir: str, max_rows: int | None = None
) -> DataFrame:
    """Return all simple paths from start to goal. Raises if there are more than ``max_rows``."""
    return paths.list_paths(
        *load_graph_and_questions(spark, data_dir),
        shortest_only=False,
        max_rows=max_rows,
    )


def path_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each shortest path into one row per task, excluding the start task."""
    return paths.explode_path_tasks(shortest_task_paths(spark, data_dir).drop("hops"))


def unavoidable_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottleneck tasks that lie on every path from a question's start to its goal."""
    return paths.find_bottlenecks(*load_graph_and_questions(spark, data_dir))


def step_sequence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each question can be answered, with its path and step sequence counts."""
    return paths.count_paths(*load_graph_and_questions(spark, data_dir))


def prerequisite_orderings(
    spark: SparkSession, data_dir: str, max_rows: int | None = None
) -> DataFrame:
    """Enumerate the permutations of direct prerequisites for each task reached by any question's shortest paths."""
    return sequences.enumerate_prerequisite_orderings(
        *load_graph_and_questions(spark, data_dir), max_rows
    )


def dependency_step_sequences(
    spark: SparkSession, data_dir: str, max_rows: int | None = None
) -> DataFrame:
    """Enumerate all prerequisite orderings along each shortest path. Raises if there are more than ``max_rows``."""
    return sequences.list_sequences(
        *load_graph_and_questions(spark, data_dir), max_rows
    )


def dependency_step_table(
    spark: SparkSession, data_dir: str, max_rows: int | None = None
) -> DataFrame:
    """Return the step sequences in wide format, ``step_1`` to ``step_N``, padding shorter ones with nulls."""
    return sequences.sequence_table(
        *load_graph_and_questions(spark, data_dir), max_rows
    )


def audit_step_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the step sequences per shortest path that are complete and in a valid execution order."""
    return audit_sequences(*load_graph_and_questions(spark, data_dir))


def required_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks that must still run to reach the goal, assuming the start task is ready."""
    return requirements.find_required_tasks(*load_graph_and_questions(spark, data_dir))


def cycle_blocked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions whose required tasks have no topological order, with the count of cycle-blocked tasks."""
    return requirements.blocked_questions(
        requirements.level_required(*load_graph_and_questions(spark, data_dir))
    )


def required_task_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the required tasks into levels whose tasks can run in parallel. Also writes ``blocked_questions``."""
    levels = checkpoint(
        requirements.level_required(*load_graph_and_questions(spark, data_dir))
    )
    store = write_outputs(
        spark, output_dir, blocked_questions=requirements.blocked_questions(levels)
    )
    if sample_ids := [
        row.question_id
        for row in store.read("blocked_questions").orderBy("question_id").take(10)
    ]:
        logger.warning(
            "cycles leave questions without a valid order, first %s; all are in %s",
            sample_ids,
            store.path,
        )
    return levels


def task_run_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a topological order of each question's required tasks. Also writes ``blocked_questions``."""
    return requirements.assign_step_numbers(
        required_task_levels(spark, data_dir, output_dir)
    )


def critical_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each required task's earliest and latest level. Tasks with zero slack are on the critical path."""
    return requirements.compute_slack(*load_graph_and_questions(spark, data_dir))
