"""Small task graphs and pure-Python reference implementations for the graph tests."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_table
from waypost.operators.graph.loading import TaskGraph

Edge = tuple[str, str]

# An 18-task workflow, mapping tasks to their direct prerequisites. There are two shortest paths from 73 to 36.
EXAMPLE_PREREQUISITES = {
    20: (21, 73, 100),
    31: (55, 75, 102),
    36: (102,),
    37: (16, 55, 75, 102),
    55: (56, 62),
    56: (94,),
    73: (39, 41),
    75: (56,),
    94: (20,),
    97: (20, 112),
    100: (39,),
    102: (56, 94, 97),
    112: (41,),
}
EXAMPLE_EDGES = [
    (str(src), str(dst))
    for dst, sources in EXAMPLE_PREREQUISITES.items()
    for src in sources
]


def make_graph(spark: SparkSession, edges: list[Edge]) -> TaskGraph:
    task_lists = make_table(
        spark, "task_lists", [(1, ",".join(task for edge in edges for task in edge))]
    )
    return TaskGraph.load(
        task_lists,
        make_table(spark, "relation_lines", list(enumerate(map("->".join, edges)))),
    )


def ask(spark: SparkSession, *pairs: Edge) -> DataFrame:
    return make_table(
        spark,
        "questions",
        [(question_id, *pair) for question_id, pair in enumerate(pairs, 1)],
    )


def build_adjacency(edges: Iterable[Edge]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def find_reachable(adjacency: dict[str, set[str]], start: str) -> set[str]:
    """Return all tasks reachable from ``start``, including ``start`` itself."""
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {task for src in frontier for task in adjacency[src]} - visited
    return visited
