"""Iterative traversal primitives used by the graph operators.

Each traversal advances a frontier of ``node`` rows along the edges, with one join and one aggregation per hop, so
converging paths are merged immediately and the cost of a hub is bounded by its degree. Several hops are batched
into one Spark job that ends in a checkpoint. Small edge tables are broadcast once for all of those hops;
larger ones are shuffled once, with hot keys salted. Traversal depth is unbounded.

An edge table may hold many separate graphs, identified by the columns it shares with the frontier.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from waypost.operators.reshape import union_all
from waypost.operators.windows import top_n_per_group
from waypost.runtime.checkpoints import (
    checkpoint,
    checkpoint_and_aggregate,
    release_checkpoints,
)
from waypost.runtime.sieve import BloomFilter
from waypost.runtime.skew import (
    HotKeys,
    Lookup,
    repartition_across_cores,
    get_partition_count,
)

HOPS_PER_JOB = 7
# Deep searches periodically checkpoint their accumulated results to keep query plans small.
_JOBS_PER_MERGE = 8
# Many searches may traverse the same edge, so this is set well below the number of edges a task could hold.
_EDGES_PER_TASK = 100_000
# Above this many edges per frontier row, extracting the nearby subgraph moves less data than shuffling all edges.
_EDGES_PER_FRONTIER_ROW = 16


def reverse_edges(edges: Lookup) -> Lookup:
    """Reverse the edges so that they point from a task to its prerequisites."""
    return edges.renamed(src="dst", dst="src")


def build_bidirectional_edges(edges: DataFrame) -> Lookup:
    """Combine the graph with its reverse, flagged by ``is_upstream``, so one traversal covers both directions."""
    directions = F.array(
        F.struct(F.lit(False).alias("is_upstream"), "src", "dst"),
        F.struct(
            F.lit(True).alias("is_upstream"),
            F.col("dst").alias("src"),
            F.col("src").alias("dst"),
        ),
    )
    return Lookup(edges.select(*edges.drop("src", "dst").columns, F.inline(directions)))


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explicitly apply the null filters that Spark would infer for only one of a frontier's two consumers.

    Both consumers then have the same plan and reuse one shuffle instead of computing the frontier twice.
    """
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


class _TraversalEdges:
    """Edges prepared once, including hot key handling, for all jobs of a traversal with searches keyed on ``by``."""

    def __init__(self, edges: Lookup, by: Sequence[str]):
        edges_df = edges.renamed(src="node", dst="next_node").hinted
        self._by = by
        self._on = [*(name for name in by if name in edges_df.columns), "node"]
        self._steps = _drop_null_keys(edges_df, [*self._on, "next_node"])
        self._hubs_split = None if edges.is_small else HotKeys(self._steps, self._on)
        self.visit_key = [*by, "node"]

    def placed(self, visits: DataFrame) -> DataFrame:
        """Return checkpointed visits with the same ``visit_key`` and partitioning as the output of ``waves``."""
        return visits

    def searches_of(self, visits: DataFrame) -> DataFrame:
        """Return the distinct search keys of checkpointed visits, for joining to other visits."""
        search_keys = visits.select(*self._by).distinct()
        return Lookup(search_keys).hinted if self._hubs_split else search_keys

    def _hop(self, frontier: DataFrame, allowed: Column) -> GroupedData:
        """Join the frontier to its allowed outgoing edges and group by search and destination node."""
        if self._hubs_split:
            joined = self._hubs_split.join(self._steps, frontier, spread_by="next_node")
        else:
            joined = frontier.join(self._steps, self._on)
        return joined.filter(allowed).groupBy(
            *self._by, F.col("next_node").alias("node")
        )

    def waves(
        self,
        frontier: DataFrame,
        hops: int,
        aggregations: Mapping[str, Column],
        allowed: Column | None = None,
    ) -> list[DataFrame]:
        """Expand a ``placed`` frontier at depth ``hops`` and return the frontier after each hop of one job."""
        frontier = _drop_null_keys(frontier, [*self._by, "node"])
        agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
        frontiers = []
        for hop in range(hops + 1, hops + HOPS_PER_JOB + 1):
            grouped = self._hop(frontier, F.lit(True) if allowed is None else allowed)
            frontier = grouped.agg(F.lit(hop).alias("hops"), *agg_exprs)
            frontiers.append(frontier)
        return frontiers

    def first_visits(
        self,
        visited: DataFrame,
        frontier: DataFrame,
        hops: int,
        carry: Mapping[str, Column],
        allowed: Column | None,
    ) -> DataFrame:
        """Return ``visited`` plus the nodes first reached in one job, starting from ``frontier`` at depth ``hops``."""
        if self._by and not self._hubs_split:
            return self._first_visits_in_place(visited, hops, carry, allowed)
        first_visit_aggs = [
            F.min("hops").alias("hops"),
            *(F.min_by(name, "hops").alias(name) for name in carry),
        ]
        visits = union_all(
            [
                self.placed(visited),
                *self.waves(self.placed(frontier), hops, carry, allowed),
            ]
        )
        return (
            visits.groupBy(*self.visit_key)
            .agg(*first_visit_aggs)
            .select(*visited.columns)
        )

    def _first_visits_in_place(
        self,
        visited: DataFrame,
        hops: int,
        carry: Mapping[str, Column],
        allowed: Column | None,
    ) -> DataFrame:
        """Expand each search without per-hop shuffles: it is bounded by its broadcast edges, so it fits in one task."""
        edges_df = self._steps.withColumnsRenamed(
            {name: f"from_{name}" for name in self._on}
        )
        join_conditions = [
            F.col("is_open"),
            *(F.col(name) == F.col(f"from_{name}") for name in self._on),
        ]
        join_conditions += [] if allowed is None else [allowed]
        moves = F.explode(
            F.sequence(F.lit(0), F.col("next_node").isNotNull().cast("int"))
        ).alias("moves")
        has_moved = F.col("moves") == 1
        destination = (
            F.when(has_moved, F.col("next_node"))
            .otherwise(F.col("node"))
            .alias("arrival")
        )
        window = Window.partitionBy(*self._by, "arrival").orderBy("moves")
        columns = [
            *map(F.col, self._by),
            F.col("arrival").alias("node"),
            (F.col("hops") + F.col("moves")).alias("hops"),
            *(
                F.when(has_moved, agg.over(window)).otherwise(F.col(name)).alias(name)
                for name, agg in carry.items()
            ),
            has_moved.alias("is_open"),
            F.lag("moves").over(window).isNull().alias("is_first"),
        ]
        visits = repartition_across_cores(visited, *self._by).withColumn(
            "is_open", F.col("hops") == hops
        )
        for _ in range(HOPS_PER_JOB):
            expanded = (
                visits.join(edges_df, join_conditions, "left")
                .select("*", moves)
                .select("*", destination)
            )
            visits = expanded.select(*columns).filter("is_first")
        return visits.select(*visited.columns)


class _SharedTraversalEdges(_TraversalEdges):
    """Edges shared by many searches, where visits far outnumber edges.

    If the edges are too large to broadcast but each node's edges fit in one task, a visit is shuffled only once:
    to its node's partition, where it is aggregated, compared with earlier visits and joined to the outgoing edges.
    Visits to nodes with a high in-degree are salted across several tasks, with those nodes' edges replicated to each.
    """

    def __init__(self, edges: Lookup, by: Sequence[str]):
        super().__init__(edges, by)
        self._funnels, self._to = None, [*self._on[:-1], "next_node"]
        n_cores = edges.table.sparkSession.sparkContext.defaultParallelism
        self._n_tasks = max(n_cores, get_partition_count(edges.n_rows, _EDGES_PER_TASK))
        if by and self._hubs_split and not self._hubs_split.salt_columns:
            self._funnels = HotKeys(
                self._steps.select(*self._to).toDF(*self._on), self._on, _EDGES_PER_TASK
            )
            salt_columns = self._funnels.salt_columns
            self._steps = self._funnels.copied(self._steps).repartition(
                self._n_tasks, *self._on, *salt_columns
            )
            self.visit_key += salt_columns

    def placed(self, visits: DataFrame) -> DataFrame:
        if not self._funnels:
            return visits
        # Spark preserves the partitioning of a union only if all its inputs are partitioned in the same way.
        incoming = _drop_null_keys(visits, [*self._by, "node"]).withColumnRenamed(
            "node", "next_node"
        )
        return self._sent(incoming).withColumnRenamed("next_node", "node")

    def _sent(self, incoming: DataFrame) -> DataFrame:
        salted = self._funnels.dealt(
            incoming, F.xxhash64(*self._by, "next_node"), self._to
        )
        return salted.repartition(self._n_tasks, *self._to, *self._funnels.salt_columns)

    def _hop(self, frontier: DataFrame, allowed: Column) -> GroupedData:
        if not self._funnels:
            return super()._hop(frontier, allowed)
        salt_columns = self._funnels.salt_columns
        joined = frontier.join(
            self._steps.hint("shuffle_hash"), [*self._on, *salt_columns]
        ).filter(allowed)
        return self._sent(joined).groupBy(
            *self._by, F.col("next_node").alias("node"), *salt_columns
        )


def _extract_frontier_subgraph(
    frontier: DataFrame, visited: DataFrame, edges: Lookup, by: Sequence[str]
) -> tuple[Lookup, DataFrame]:
    """Return the edges and ``visited`` rows within one job's hops of ``frontier``, without shuffling the rest."""
    graph_keys = [name for name in by if name in edges.table.columns]
    edges, levels = edges.renamed(src="node"), [frontier.select(*graph_keys, "node")]
    while (
        len(levels) <= HOPS_PER_JOB
        and (out_edges := edges.narrowed_to(levels[-1])).n_rows
    ):
        levels.append(out_edges.table.select(*graph_keys, F.col("dst").alias("node")))
    nodes = union_all(levels)
    return edges.narrowed_to(nodes).renamed(node="src"), BloomFilter(
        nodes, nodes.columns
    ).possible(visited)


def reach(
    seeds: DataFrame,
    edges: Lookup,
    carry: Mapping[str, Column] | None = None,
    allowed: Column | None = None,
) -> DataFrame:
    """Run a breadth-first search and return every node reachable from a seed, with its minimum ``hops``.

    The seed columns other than ``node`` and those in ``carry`` form the search key. Each ``carry``
    column is recomputed by its aggregate over the incoming edges on shortest paths. Both those aggregates
    and the edge filter ``allowed`` can reference the current row, the edge's columns and ``next_node``.
    """
    carry = carry or {}
    by = [name for name in seeds.columns if name != "node" and name not in carry]
    traversal = full_traversal = _SharedTraversalEdges(edges, by)
    frontier = checkpoint(seeds.withColumn("hops", F.lit(0)))
    hops = 0
    reached = visited = frontier
    while True:
        new_visits = traversal.first_visits(
            visited, frontier, hops, carry, allowed
        ).filter(F.col("hops") > hops)
        hops += HOPS_PER_JOB
        new_visits, metrics = checkpoint_and_aggregate(
            new_visits, n_open=F.count_if(F.col("hops") == hops)
        )
        reached = reached.unionByName(new_visits)
        if not metrics["n_open"]:
            return reached
        if hops % (HOPS_PER_JOB * _JOBS_PER_MERGE) == 0:
            reached = checkpoint(reached)
        frontier = new_visits.filter(F.col("hops") == hops)
        visited = (
            reached.join(full_traversal.searches_of(frontier), by, "semi")
            if by
            else reached
        )
        traversal = full_traversal
        if not edges.is_small and edges.n_rows > max(
            metrics["n_open"] * _EDGES_PER_FRONTIER_ROW, _EDGES_PER_TASK
        ):
            subgraph, visited = _extract_frontier_subgraph(frontier, visited, edges, by)
            traversal = _SharedTraversalEdges(subgraph, by)


def reach_twice(seeds: DataFrame, edges: Lookup, allowed: Column) -> DataFrame:
    """Run a multi-source ``reach`` and return each node's two nearest seeds, as ``seed`` and ``hops``.

    Each hop propagates only the minimum and maximum seed, which are distinct whenever at least two seeds arrive.
    """
    by = seeds.drop("node").columns
    traversal = _SharedTraversalEdges(edges, by)
    hops = 0
    completed = []
    visited = checkpoint(seeds.withColumns({"seed": F.col("node"), "hops": F.lit(0)}))
    seed_aggs = {"low": F.min("low"), "high": F.max("high")}
    seed = F.explode(F.array_distinct(F.array(*seed_aggs))).alias("seed")
    while True:
        frontier = traversal.placed(visited.filter(F.col("hops") == hops))
        frontiers = traversal.waves(
            frontier.withColumns(dict.fromkeys(seed_aggs, F.col("seed"))),
            hops,
            seed_aggs,
            allowed,
        )
        candidates = union_all(
            [
                traversal.placed(visited),
                *(df.select(*traversal.visit_key, "hops", seed) for df in frontiers),
            ]
        )
        min_hops = candidates.groupBy(*traversal.visit_key, "seed").agg(
            F.min("hops").alias("hops")
        )
        hops += HOPS_PER_JOB
        nearest = top_n_per_group(
            min_hops, traversal.visit_key, ["hops", "seed"], 2, "place"
        )
        visited, metrics = checkpoint_and_aggregate(
            nearest.select(*by, "node", "seed", "hops"),
            n_open=F.count_if(F.col("hops") == hops),
        )
        if not metrics["n_open"]:
            return union_all([*completed, visited])
        active_searches = traversal.searches_of(visited.filter(F.col("hops") == hops))
        completed.append(visited.join(active_searches, by, "anti"))
        visited = visited.join(active_searches, by, "semi")


def compute_longest_chain_lengths(edges: Lookup) -> DataFrame:
    """For each node with an incoming edge, return the length in ``hops`` of the longest path ending there.

    The length is null for nodes on or downstream of a cycle. Frontier n holds the nodes where a walk of n edges ends,
    so each frontier is a subset of the previous one; once it stops shrinking, the remaining lengths are unbounded.
    """
    by = edges.table.drop("src", "dst").columns
    frontier = edges.table.select(
        *by, F.col("dst").alias("node"), F.lit(1).alias("hops")
    ).distinct()
    hops = 1
    completed = []
    while True:
        visits = union_all(
            [frontier, *_TraversalEdges(edges, by).waves(frontier, hops, {})]
        )
        hops += HOPS_PER_JOB
        longest, metrics = checkpoint_and_aggregate(
            visits.groupBy(*by, "node").agg(F.max("hops").alias("hops")),
            n_open=F.count_if(F.col("hops") == hops),
            n_lost=F.count_if(F.col("hops") == hops - 1),
        )
        if not (metrics["n_open"] and metrics["n_lost"]):
            return union_all(
                [*completed, longest.withColumn("hops", F.nullif("hops", F.lit(hops)))]
            )
        completed.append(longest.filter(F.col("hops") < hops))
        frontier = longest.filter(F.col("hops") == hops)
        edges = Lookup(
            edges.table.join(
                frontier.withColumnRenamed("node", "src"), [*by, "src"], "semi"
            )
        )


def spread(
    values: DataFrame,
    edges: Lookup,
    merge: Callable[[Column], Column],
    change_key: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Propagate values until each node holds the ``merge`` of its own ``value`` and those of all its ancestors.

    ``merge`` must be an idempotent aggregate, such as a minimum or a sketch union.
    A value is treated as changed, and is propagated again, when its ``change_key`` changes.
    """
    by = values.drop("node", "value").columns
    value = F.col("value")
    previous_value = merge(F.when(F.col("hops") < HOPS_PER_JOB, value))
    has_changed = ~change_key(merge(value)).eqNullSafe(change_key(previous_value))
    traversal = _TraversalEdges(edges, by)
    state = frontier = checkpoint(values)
    while True:
        previous_state = state
        frontiers = traversal.waves(frontier, 0, {"value": merge(value)})
        candidates = union_all(
            [state.select(*values.columns, F.lit(0).alias("hops")), *frontiers]
        )
        state, metrics = checkpoint_and_aggregate(
            candidates.groupBy(*by, "node").agg(
                merge(value).alias("value"), has_changed.alias("is_open")
            ),
            n_open=F.count_if("is_open"),
        )
        release_checkpoints(previous_state)
        if not metrics["n_open"]:
            return state.drop("is_open")
        frontier = state.filter("is_open")
