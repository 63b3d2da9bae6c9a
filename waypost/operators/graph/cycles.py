"""Circular dependencies: finding them, seeing what they block, and proposing edges to cut."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.graph.components import label_components
from waypost.operators.graph.loading import EDGE_COLUMNS, TaskGraph
from waypost.operators.graph.traversal import (
    build_bidirectional_edges,
    compute_longest_chain_lengths,
    spread,
    reverse_edges,
)
from waypost.operators.reshape import union_all
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_aggregate
from waypost.runtime.shipping import register_pickle_by_value
from waypost.runtime.skew import Lookup, lookup_join

register_pickle_by_value(__name__)

EDGES_PER_SEARCH = 200_000


def _join_endpoint_labels(
    edges: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a table of nodes and their one label."""
    lookup = Lookup(labels.toDF("node", "label"))
    for end in EDGE_COLUMNS:
        edges = lookup.renamed(node=end, label=f"{end}_label").join_to(
            edges, [end], how
        )
    return edges


def _filter_same_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The edges whose ends have the same label, with that label."""
    labelled = _join_endpoint_labels(edges.select(*EDGE_COLUMNS), labels).filter(
        F.col("src_label") == F.col("dst_label")
    )
    return labelled.select(*EDGE_COLUMNS, F.col("src_label").alias(labels.columns[1]))


def _find_scc_edges(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """The edges on cycles with their strongly connected ``component``, given the edges' ``chain_lengths``.

    Only a node with endless chains in both directions can be on a cycle. Among those, each pass finds
    every node's lowest ancestor and lowest descendant. If the two are the same node, that names its
    component. Otherwise its component shares both, so the next pass keeps only edges whose ends do.
    """
    after_cycles = Lookup(_filter_unbounded_edges(edges, chains))
    edges = _filter_unbounded_edges(
        after_cycles.table, compute_longest_chain_lengths(reverse_edges(after_cycles))
    )
    bounds = F.struct(F.min("value").alias("low"), F.max("value").alias("high")).alias(
        "bounds"
    )
    is_component = F.col("bounds.low") == F.col("bounds.high")
    found = []
    while True:
        links = build_bidirectional_edges(edges)
        ends = links.table.select(
            "is_upstream", F.explode(F.array(*EDGE_COLUMNS)).alias("node")
        ).distinct()
        lowest = (
            spread(ends.withColumn("value", F.col("node")), links, F.min)
            .groupBy("node")
            .agg(bounds)
        )
        kept = _filter_same_label_edges(
            links.table.filter(~F.col("is_upstream")), lowest
        )
        kept, measured = checkpoint_and_aggregate(
            kept, n_undecided=F.count_if(~is_component)
        )
        found.append(
            kept.filter(is_component).select(
                *EDGE_COLUMNS, F.col("bounds.low").alias("component")
            )
        )
        if not measured["n_undecided"]:
            return union_all(found)
        edges = kept.filter(~is_component).select(*EDGE_COLUMNS)


def _filter_unbounded_edges(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """The edges between nodes whose chains have no finite length."""
    endless = chains.filter(F.col("hops").isNull()).select("node")
    return edges.join(endless.toDF("src"), "src", "semi").join(
        endless.toDF("dst"), "dst", "semi"
    )


def find_cyclic_edges(edges: Lookup) -> DataFrame:
    """``src, dst, component`` for the edges that lie on a cycle, self-edges included."""
    return _find_scc_edges(edges.table, compute_longest_chain_lengths(edges))


def _component_members(cyclic: DataFrame) -> DataFrame:
    return cyclic.select(F.col("src").alias("node"), "component").distinct()


def find_cycle_groups(graph: TaskGraph) -> DataFrame:
    """Each task on a cycle, with the smallest id and the size of its group of mutually dependent tasks."""
    members = graph.tasks.named(
        _component_members(find_cyclic_edges(graph.edges)), task_id="node"
    )
    return label_components(members, "task_id", "cycle_group", "group_size")


def compute_task_levels(graph: TaskGraph) -> DataFrame:
    """Every task's level in a run from scratch, or a ``status`` that says how a cycle prevents one."""
    chains = compute_longest_chain_lengths(graph.edges).withColumn(
        "is_endless", F.col("hops").isNull()
    )
    status = (
        F.when(F.col("component").isNotNull(), "on_cycle")
        .when(F.col("is_endless"), "blocked")
        .otherwise("ok")
    )
    level = F.when(F.col("is_endless").isNull(), 0).otherwise(F.col("hops"))
    return (
        graph.tasks.table.join(chains, "node", "left")
        .join(
            _component_members(_find_scc_edges(graph.edges.table, chains)),
            "node",
            "left",
        )
        .select("task_id", status.alias("status"), level.alias("task_level"))
    )


def find_feedback_edges(graph: TaskGraph) -> DataFrame:
    """Every edge on a cycle, ``removed`` marking a set that breaks all cycles and has no edge to spare.

    Each group is entered at a root that keeps a path to all its tasks, so every edge back to the root
    closes a cycle. Without those edges it falls into smaller groups, which are treated in the same way.
    That takes one pass per level, so a task finishes a group of bounded size alone, with the same cuts.
    """
    cyclic = find_cyclic_edges(graph.edges)
    is_loop = F.col("src") == F.col("dst")
    cuts = [cyclic.filter(is_loop).select(*EDGE_COLUMNS)]
    edges = cyclic.filter(~is_loop).withColumn("is_entrance", F.lit(True))
    is_large = F.col("n_edges") > EDGES_PER_SEARCH
    into_root = F.col("dst") == F.col("root")
    # One cut opens a plain ring.
    is_unsettled = ~into_root & (F.col("n_edges") > F.col("n_tasks"))
    while True:
        edges, measured = checkpoint_and_aggregate(
            _with_roots(edges), n_large=F.count_if(is_unsettled & is_large)
        )
        small = (
            edges.filter(is_unsettled & ~is_large)
            .select("root", *EDGE_COLUMNS)
            .groupBy("root")
        )
        cuts += [
            edges.filter(into_root).select(*EDGE_COLUMNS),
            small.applyInArrow(_find_nested_feedback_edges, "src BIGINT, dst BIGINT"),
        ]
        if not measured["n_large"]:
            break
        edges = _find_nested_sccs(
            Lookup(edges.filter(is_unsettled & is_large).select(*EDGE_COLUMNS))
        )

    marked = cyclic.join(
        union_all(cuts).withColumn("removed", F.lit(True)), EDGE_COLUMNS, "left"
    ).fillna(False)
    named = checkpoint(graph.tasks.named(marked, src="src", dst="dst"))
    groups = named.groupBy("component").agg(F.min("src").alias("cycle_group"))
    return lookup_join(named, groups, ["component"]).select(
        *EDGE_COLUMNS, "cycle_group", "removed"
    )


def _with_roots(edges: DataFrame) -> DataFrame:
    """Add each group's ``n_edges``, ``n_tasks`` and ``root``.

    The edges into the root will be cut, so it is an entrance with few of those and many edges out.
    """
    out_of = edges.groupBy(F.col("src").alias("dst")).agg(F.count("*").alias("n_out"))
    nodes = (
        edges.groupBy("component", "dst", "is_entrance")
        .agg(F.count("*").alias("n_in"))
        .join(out_of, "dst")
    )
    merit = (F.col("n_out") ** 2 / F.col("n_in")).alias("merit")
    root = F.max(F.struct("is_entrance", merit, "dst"))["dst"]
    sizes = F.sum("n_in").alias("n_edges"), F.count("*").alias("n_tasks")
    groups = nodes.groupBy("component").agg(root.alias("root"), *sizes)
    return lookup_join(edges, groups, ["component"])


def _find_nested_sccs(edges: Lookup) -> DataFrame:
    """The edges still on cycles. ``is_entrance`` tells if ``dst`` is also reached from outside its group."""
    labelled = checkpoint(
        _join_endpoint_labels(
            edges.table, _component_members(find_cyclic_edges(edges)), "left"
        )
    )
    is_inner = F.coalesce(F.col("src_label") == F.col("dst_label"), F.lit(False))
    entrances = labelled.groupBy("dst").agg(F.bool_or(~is_inner).alias("is_entrance"))
    inner = labelled.filter(is_inner).select(
        *EDGE_COLUMNS, F.col("dst_label").alias("component")
    )
    return lookup_join(inner, entrances, ["dst"])


def _dfs_postorder(
    starts: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Each node as a depth-first search leaves it, with the start from which it was found."""
    untried, seen = defaultdict(list), set()
    for src, dst in edges:
        untried[src].append(dst)
    for start in starts:
        path = [] if start in seen else [start]
        seen.add(start)
        while path:
            if not untried[path[-1]]:
                yield path.pop(), start
            elif (node := untried[path[-1]].pop()) not in seen:
                seen.add(node)
                path.append(node)


def _find_nested_feedback_edges(group: pa.Table) -> pa.Table:
    """What further passes of ``_inner_groups`` and ``_with_roots`` would cut. Groups are found by Kosaraju's method."""
    edges, cuts = list(zip(group["src"].to_pylist(), group["dst"].to_pylist())), []
    while edges:
        order = [node for node, _ in _dfs_postorder((src for src, _ in edges), edges)]
        group_of = dict(
            _dfs_postorder(reversed(order), ((dst, src) for src, dst in edges))
        )
        entrances = {dst for src, dst in edges if group_of[src] != group_of[dst]}
        edges = [(src, dst) for src, dst in edges if group_of[src] == group_of[dst]]
        n_out, n_in = Counter(src for src, _ in edges), Counter(dst for _, dst in edges)
        by_merit = sorted(
            n_in,
            key=lambda node: (node in entrances, n_out[node] ** 2 / n_in[node], node),
        )
        roots = set({group_of[node]: node for node in by_merit}.values())
        cuts += ({"src": src, "dst": dst} for src, dst in edges if dst in roots)
        edges = [(src, dst) for src, dst in edges if dst not in roots]
    return pa.Table.from_pylist(cuts, group.select(["src", "dst"]).schema)
