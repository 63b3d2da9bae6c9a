"""Transitive dependency analysis over the whole task graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.graph.components import label_components, with_components
from waypost.operators.graph.loading import EDGE_COLUMNS, TaskGraph
from waypost.operators.graph.traversal import reach, reach_twice, spread, reverse_edges
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import lookup_join

# 2^12 HyperLogLog registers have a standard error of 1.6%. Small sets use an exact, sparse representation.
_HLL_PRECISION = 12


def find_all_ancestors(graph: TaskGraph) -> DataFrame:
    """Return ``task_id, ancestor_id, hops`` for every pair of distinct tasks connected by a path."""
    reachable = reach(graph.tasks.table, reverse_edges(graph.edges))
    return graph.tasks.named(reachable.filter(F.col("hops") > 0), ancestor_id="node")


def find_redundant_edges(graph: TaskGraph) -> DataFrame:
    """Return the edges implied by an alternative path, with the length of the shortest one as ``detour_hops``.

    An alternative path reaches ``dst`` through one of its other prerequisites, so each ``dst`` gets one
    search that starts from all its prerequisites and excludes ``dst`` itself. Of the two prerequisites
    nearest to ``src``, one is ``src`` itself and the other is the last node before ``dst`` on the shortest
    alternative path.
    """
    edges = graph.edges.table.filter(F.col("src") != F.col("dst"))
    fan_in_nodes = (
        graph.prerequisite_counts().filter(F.col("n_prerequisites") > 1).select("dst")
    )
    candidate_edges = lookup_join(edges, fan_in_nodes, ["dst"], "semi")
    seeds = candidate_edges.select(
        F.col("dst").alias("target"), F.col("src").alias("node")
    )
    reachable = reach_twice(
        seeds, reverse_edges(graph.edges), allowed=F.col("next_node") != F.col("target")
    )
    detours = (
        reachable.filter(F.col("hops") > 0)
        .select("node", "target", "hops")
        .toDF(*EDGE_COLUMNS, "hops")
    )
    redundant_edges = (
        graph.edges.join_to(detours, EDGE_COLUMNS, "semi")
        .groupBy(*EDGE_COLUMNS)
        .agg((F.min("hops") + 1).alias("detour_hops"))
    )
    return graph.tasks.named(checkpoint(redundant_edges), src="src", dst="dst")


def estimate_impact(graph: TaskGraph) -> DataFrame:
    """Return each task's exact count of direct dependents and approximate count of descendants.

    HyperLogLog sketches of descendants are propagated upstream, so the cost scales with the number of
    edges rather than the number of ancestor pairs. See Boldi, Rosa and Vigna, "HyperANF", WWW 2011.
    """
    edges = graph.edges.table.filter(F.col("src") != F.col("dst"))
    # Include each task in its own sketch, since a cycle would add it anyway.
    members = edges.select(
        F.col("src").alias("node"), F.explode(F.array(*EDGE_COLUMNS)).alias("member")
    )
    sketches = members.groupBy("node").agg(
        F.hll_sketch_agg("member", _HLL_PRECISION).alias("value")
    )
    merged_sketches = spread(
        sketches, reverse_edges(graph.edges), F.hll_union_agg, F.hll_sketch_estimate
    )
    direct_counts = edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("n_direct")
    )
    n_descendants = F.greatest(F.hll_sketch_estimate("value") - 1, "n_direct").alias(
        "n_descendants"
    )
    counts = direct_counts.join(merged_sketches, "node").select(
        "node", "n_direct", n_descendants
    )
    return graph.tasks.table.join(counts, "node", "left").drop("node").fillna(0)


def find_weakly_connected_components(graph: TaskGraph) -> DataFrame:
    """Return each task with the smallest task id and the size of its weakly connected component."""
    components = with_components(graph.tasks.table, "node", graph.edges.table)
    return label_components(components, "task_id", "group_id", "group_size")
