"""Queries over the full task dependency graph."""

from pyspark.sql import DataFrame, SparkSession

from waypost.operators.graph import cycles, lineage, loading
from waypost.plans.inputs import load_graph
from waypost.sources.tables import read_table


def load_task_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct task id with its occurrence count and the number of lists that contain it."""
    return loading.count_mentions(read_table(spark, data_dir, "task_lists"))


def load_task_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edges between listed tasks, with the number of relation lines for each edge."""
    tasks = loading.get_distinct_task_ids(read_table(spark, data_dir, "task_lists"))
    return loading.build_edges(tasks, read_table(spark, data_dir, "relation_lines"))


def validate_relation_lines(
    spark: SparkSession, data_dir: str, on_malformed: loading.OnMalformed = "drop"
) -> DataFrame:
    """Return the relation lines rejected for being malformed, referencing an unknown task, or being duplicates."""
    tasks = loading.get_distinct_task_ids(read_table(spark, data_dir, "task_lists"))
    return loading.find_rejected_relations(
        tasks, read_table(spark, data_dir, "relation_lines"), on_malformed
    )


def direct_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's direct prerequisites, with its prerequisite and dependent counts."""
    tasks = loading.get_distinct_task_ids(read_table(spark, data_dir, "task_lists"))
    return loading.summarise_neighbours(
        tasks, loading.build_edges(tasks, read_table(spark, data_dir, "relation_lines"))
    )


def task_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's direct and transitive prerequisites, with the minimum hop count to each."""
    return lineage.find_all_ancestors(load_graph(spark, data_dir))


def approx_task_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many downstream tasks each task would block if it failed."""
    return lineage.estimate_impact(load_graph(spark, data_dir))


def redundant_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitively redundant edges, each with the length of its shortest alternative path."""
    return lineage.find_redundant_edges(load_graph(spark, data_dir))


def independent_task_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tasks into weakly connected components, which can be run or owned independently."""
    return lineage.find_weakly_connected_components(load_graph(spark, data_dir))


def graph_task_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's topological level in a full run, or flag it as on a cycle or blocked by one."""
    return cycles.compute_task_levels(load_graph(spark, data_dir))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of tasks with circular dependencies (cyclic strongly connected components)."""
    return cycles.find_cycle_groups(load_graph(spark, data_dir))


def break_dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges on cycles, flagging a minimal feedback edge set whose removal makes the graph acyclic."""
    return cycles.find_feedback_edges(load_graph(spark, data_dir))
