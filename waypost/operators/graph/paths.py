"""Paths from a question's start to its goal.

The search runs upstream from the goal, because a goal has few ancestors whereas a shared root leads
almost everywhere. Paths are then walked from the start along edges that are known to reach the goal.
A ``path`` is an array of nodes, and a ``task_path`` is their ids joined by commas.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.orderings import factorial
from waypost.operators.graph.loading import TaskGraph
from waypost.operators.graph.questions import (
    PAIR_KEY,
    count_questions_per_pair,
    join_pair_results,
    filter_valid_questions,
    with_status,
)
from waypost.operators.graph.traversal import reach, spread, reverse_edges
from waypost.operators.reshape import union_all
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_aggregate
from waypost.runtime.sieve import BloomFilter
from waypost.runtime.skew import HotKeys, Lookup, lookup_join, get_partition_count

_STEPS_PER_JOB = 10
# A salted step reads the walks twice, so each one doubles the size of a job's plan.
_SALTED_STEPS_PER_JOB = 2
_SALTS_PER_TASK = 128
# More joins in one stage would make its generated code too long for the JVM to compile.
_STEPS_PER_STAGE = 5
# A walk that has branched this often waits for the next job, before which walks are counted and dealt out.
_BRANCHES_PER_JOB = 1000
_WALKS_PER_TASK = 10_000
# If a goal has at most this many steps toward it, each of its walks can carry them all along.
_STEPS_PER_WALK = 256


class RowLimitExceededError(ValueError):
    """A listing would be longer than the caller allows. Listings are never cut short instead."""


def _build_search_seeds(goals: DataFrame) -> DataFrame:
    """The seeds of one upstream search for each distinct ``goal``."""
    return goals.select("goal", F.col("goal").alias("node")).distinct()


def join_on_start(to_goal: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose goal can be reached, with what the search from the goal found at their start."""
    return pairs.join(to_goal.withColumnRenamed("node", "start"), PAIR_KEY)


def find_distances_to_goals(goals: DataFrame, graph: TaskGraph) -> DataFrame:
    """For each ``goal``, every ``node`` that leads to it, itself included, with the fewest ``hops``."""
    return reach(_build_search_seeds(goals), reverse_edges(graph.edges))


def find_shortest_paths_to_goals(goals: DataFrame, graph: TaskGraph) -> DataFrame:
    """The ``distances_to`` the goals, each with one shortest ``path``."""
    seeds = _build_search_seeds(goals).withColumn("path", F.array("goal"))
    return reach(
        seeds,
        reverse_edges(graph.edges),
        {"path": F.min(F.concat(F.array("next_node"), "path"))},
    )


def _edges_toward_goal(
    graph: TaskGraph, to_goal: DataFrame, *columns: str
) -> DataFrame:
    """Per goal, the edges among its ancestors, with the ``hops_left`` from ``dst`` and its other ``columns``."""
    ends = to_goal.select(
        "goal", F.col("node").alias("dst"), F.col("hops").alias("hops_left"), *columns
    )
    incoming = graph.edges.narrowed_to(ends.select("dst"))
    return incoming.fan_out(ends, ["dst"]).filter(F.col("src") != F.col("goal"))


def _with_task_ids(graph: TaskGraph, visits: DataFrame) -> DataFrame:
    return checkpoint(
        graph.tasks.few_named(visits.withColumn("id", F.col("node")), task_id="id")
    )


def _prune_beyond_starts(to_goal: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per goal, the visits to the starts that are ``farthest`` from it, and all visits that are closer."""
    starts = checkpoint(
        join_on_start(to_goal, pairs).select(
            "goal", F.col("start").alias("node"), "hops"
        )
    )
    limits = Lookup(starts.groupBy("goal").agg(F.max("hops").alias("farthest")))
    closer = limits.join_to(to_goal, ["goal"]).filter(F.col("hops") < F.col("farthest"))
    return closer.unionByName(
        limits.join_to(starts, ["goal"]).filter(F.col("hops") == F.col("farthest"))
    )


def _prepare_path_search(
    graph: TaskGraph, to_goal: DataFrame, pairs: DataFrame, shortest_only: bool
) -> tuple[DataFrame, DataFrame]:
    """The pairs ``at_start`` and the ``_edges_toward_goal`` that their walks may need, both with a ``task_id``.

    A shortest path comes closer with every step, so nothing beyond a goal's farthest start matters to it.
    Leaving that out takes a few more jobs, which a graph that can be broadcast is spared.
    """
    if graph.edges.is_small or not shortest_only:
        visits = _with_task_ids(graph, to_goal)
        return join_on_start(visits, pairs), _edges_toward_goal(
            graph, visits, "task_id"
        )
    pairs = Lookup(pairs).hinted
    visits = _with_task_ids(graph, _prune_beyond_starts(to_goal, pairs))
    edges = _edges_toward_goal(
        graph, visits.filter(F.col("hops") < F.col("farthest")), "task_id"
    )
    closing_in = visits.select(
        "goal", F.col("node").alias("src"), (F.col("hops") - 1).alias("hops_left")
    )
    return join_on_start(visits, pairs), BloomFilter(
        closing_in, closing_in.columns
    ).possible(edges)


def _build_step_lookup(edges: DataFrame, shortest_only: bool) -> Lookup:
    """The ``_edges_toward_goal`` that a walk may take, with the id of ``dst`` and at most how many leave ``src``."""
    fork = Window.partitionBy("goal", "src")
    choices = {
        "n_choices": F.count("*").over(fork),
        "best": F.min("hops_left").over(fork),
    }
    steps = edges.withColumns(choices)
    steps = (
        steps.filter(F.col("hops_left") == F.col("best")) if shortest_only else steps
    ).drop("best")
    return Lookup(steps).renamed(
        goal="step_goal", hops_left="step_left", task_id="dst_id"
    )


def enumerate_paths(
    graph: TaskGraph,
    valid: DataFrame,
    to_goal: DataFrame,
    shortest_only: bool = True,
    max_rows: int | None = None,
) -> DataFrame:
    """Per pair, each ``path`` and ``task_path``, with ``n_questions`` and the pair's ``fewest_hops``.

    ``to_goal`` holds the ``distances_to`` the goals.
    """
    starts, edges = _prepare_path_search(
        graph,
        to_goal.select("goal", "node", "hops"),
        count_questions_per_pair(valid),
        shortest_only,
    )
    steps = _build_step_lookup(edges, shortest_only)
    starts = starts.select(
        *PAIR_KEY,
        "n_questions",
        F.array("start").alias("path"),
        F.col("task_id").alias("task_path"),
        *(
            F.col("hops").alias(name)
            for name in ("fewest_hops", "hops_left", "closest")
        ),
    )

    has_arrived = F.col("hops_left") == 0
    # A walk that is as close to the goal as it has ever been can finish without meeting itself.
    will_arrive = F.col("hops_left") == F.col("closest")
    arrived, n_rows = [], 0
    for walks, walk_on in _plan_walk_strategies(starts, steps, shortest_only):
        n_open = steps.n_rows or 1
        while n_open:
            walks, measured = checkpoint_and_aggregate(
                walk_on(walks, get_partition_count(n_open, _WALKS_PER_TASK)),
                n_open=F.count_if(~has_arrived),
                n_certain=F.sum(F.when(will_arrive, F.col("n_questions"))),
                n_arrived=F.sum(F.when(has_arrived, F.col("n_questions"))),
            )
            if (
                max_rows is not None
                and n_rows + (measured["n_certain"] or 0) > max_rows
            ):
                raise RowLimitExceededError(
                    f"the questions have more than {max_rows} paths"
                )
            arrived.append(walks.filter(has_arrived))
            n_rows += measured["n_arrived"] or 0
            walks = walks.filter(~has_arrived)
            n_open = measured["n_open"]
    return union_all(arrived).drop("hops_left", "closest")


def _plan_walk_strategies(
    starts: DataFrame, steps: Lookup, shortest_only: bool
) -> Iterator[tuple[DataFrame, Callable[[DataFrame, int], DataFrame]]]:
    """The walks in parts, each with the function that extends them by a few steps in a given number of tasks.

    Steps that are too many to broadcast travel with the walks, unless their goal alone has a great many.
    """
    if steps.is_small:
        yield starts, partial(_walk_with_joins, steps, shortest_only)
        return
    wide = Lookup(
        steps.table.groupBy("step_goal")
        .count()
        .filter(F.col("count") > _STEPS_PER_WALK)
        .drop("count")
    )
    starts = checkpoint(starts)
    wide_goals = wide.renamed(step_goal="goal")
    carried = partial(
        _walk_with_embedded_steps,
        wide.join_to(steps.table, ["step_goal"], "anti"),
        shortest_only,
    )
    yield wide_goals.join_to(starts, ["goal"], "anti"), carried
    if wide.n_rows:
        joined = partial(
            _walk_with_joins,
            Lookup(wide.join_to(steps.table, ["step_goal"], "semi")),
            shortest_only,
        )
        yield wide_goals.join_to(starts, ["goal"], "semi"), joined


def _is_valid_step(src: Column, dst: Column, shortest_only: bool) -> Column:
    can_take = (F.element_at("path", -1) == src) & (
        F.col("n_branches") <= _BRANCHES_PER_JOB
    )
    return can_take if shortest_only else can_take & ~F.array_contains("path", dst)


def _extend_walks(offered: DataFrame, columns: list[str]) -> DataFrame:
    """Extend each walk by the step in its row. Those that wait or are at their goal stay, and dead ends drop out."""
    has_step = F.col("dst").isNotNull()
    is_alive = (
        has_step | (F.col("n_branches") > _BRANCHES_PER_JOB) | (F.col("hops_left") == 0)
    )
    stepped = {
        "path": F.when(has_step, F.concat("path", F.array("dst"))).otherwise(
            F.col("path")
        ),
        "task_path": F.concat_ws(",", "task_path", "dst_id"),
        "hops_left": F.coalesce("step_left", "hops_left"),
        "closest": F.least("step_left", "closest"),
        "n_branches": F.col("n_branches") * F.coalesce("n_choices", F.lit(1)),
    }
    return offered.filter(is_alive).withColumns(stepped).select(*columns)


def _walk_with_embedded_steps(
    steps: DataFrame, shortest_only: bool, walks: DataFrame, n_tasks: int
) -> DataFrame:
    """Hand each walk all the steps toward its goal, after which it goes on without a join."""
    needed = lookup_join(
        steps,
        walks.select(F.col("goal").alias("step_goal")).distinct(),
        ["step_goal"],
        "semi",
    )
    step = F.struct(*steps.drop("step_goal").columns)
    by_goal = needed.repartition(n_tasks, "step_goal").groupBy(
        F.col("step_goal").alias("goal")
    )
    hot_goals = HotKeys(walks, ["goal"], _WALKS_PER_TASK)
    walks = hot_goals.dealt(
        walks.withColumn("n_branches", F.lit(1)), F.xxhash64("path")
    )
    on = ["goal", *hot_goals.salt_columns]
    lists = hot_goals.copied(by_goal.agg(F.collect_list(step).alias("steps")))
    walks = walks.repartition(n_tasks, *on).join(lists, on, "left")
    choices = F.filter(
        "steps", lambda step: _is_valid_step(step["src"], step["dst"], shortest_only)
    )
    for _ in range(_STEPS_PER_JOB):
        walks = _extend_walks(
            walks.select("*", F.inline_outer(F.when(F.col("hops_left") > 0, choices))),
            walks.columns,
        )
    return walks.drop("n_branches", "steps", *hot_goals.salt_columns)


def _walk_with_joins(
    steps: Lookup, shortest_only: bool, walks: DataFrame, n_tasks: int
) -> DataFrame:
    """Join the walks to the steps once for every step that they take."""
    can_step = (F.col("goal") == F.col("step_goal")) & _is_valid_step(
        F.col("src"), F.col("dst"), shortest_only
    )
    walks = walks.withColumn("n_branches", F.lit(1))
    table = steps.hinted
    for step in range(_STEPS_PER_JOB if steps.is_small else _SALTED_STEPS_PER_JOB):
        if not steps.is_small:
            offered = _salted_join_by_path(walks, table, can_step, n_tasks)
        elif step % _STEPS_PER_STAGE == 0:
            offered = walks.repartition(n_tasks, "goal", "path").join(
                table, can_step, "left"
            )
        else:
            offered = walks.join(table, can_step, "left")
        walks = _extend_walks(offered, walks.columns)
    return walks.drop("n_branches")


def _salted_join_by_path(
    walks: DataFrame, steps: DataFrame, can_step: Column, n_tasks: int
) -> DataFrame:
    """A left join that salts the walks by their path, so that those at a bottleneck do not meet in one task.

    A step is copied only to the salts at which some walk waits for it, so no hot key has to be known in advance.
    """
    walks = walks.withColumn(
        "salt", F.pmod(F.xxhash64("path"), F.lit(n_tasks * _SALTS_PER_TASK))
    )
    waiting = (
        walks.select("goal", F.element_at("path", -1), "salt")
        .toDF("step_goal", "src", "step_salt")
        .distinct()
    )
    copies = steps.join(waiting, ["step_goal", "src"])
    return walks.join(copies, can_step & (F.col("salt") == F.col("step_salt")), "left")


def list_paths(
    graph: TaskGraph,
    questions: DataFrame,
    shortest_only: bool = True,
    max_rows: int | None = None,
) -> DataFrame:
    """Each question's shortest paths, or all that visit no task twice: ``task_path, hops, is_shortest``.

    Raises ``TooManyRows`` as soon as more than ``max_rows`` rows are certain.
    """
    valid = filter_valid_questions(graph, questions)
    paths = enumerate_paths(
        graph, valid, find_distances_to_goals(valid, graph), shortest_only, max_rows
    )
    hops = F.size("path") - 1
    is_shortest = hops == F.col("fewest_hops")
    paths = paths.select(
        *PAIR_KEY, "task_path", hops.alias("hops"), is_shortest.alias("is_shortest")
    )
    return join_pair_results(valid, paths).select(
        "question_id", "task_path", "hops", "is_shortest"
    )


def explode_path_tasks(paths: DataFrame) -> DataFrame:
    """One row for each ``task_id`` of a ``task_path`` after its start, with its ``stop_no`` from 1."""
    stops = paths.select(
        "*", F.posexplode(F.split("task_path", ",")).alias("stop_no", "task_id")
    )
    return stops.filter(F.col("stop_no") > 0)


def count_paths(graph: TaskGraph, questions: DataFrame) -> DataFrame:
    """For every question, how many shortest paths and step sequences it has, without listing any."""
    valid = filter_valid_questions(graph, questions)
    orders = graph.prerequisite_counts().select(
        "dst", factorial(F.col("n_prerequisites")).alias("n_orders")
    )
    edges = Lookup(lookup_join(graph.edges.table, orders, ["dst"]))
    counts = {
        "n_paths": F.sum("n_paths"),
        "n_sequences": F.sum(F.col("n_sequences") * F.col("n_orders")),
    }
    to_goal = reach(
        _build_search_seeds(valid).withColumns(dict.fromkeys(counts, F.lit(1.0))),
        reverse_edges(edges),
        counts,
    )
    per_pair = join_on_start(to_goal, count_questions_per_pair(valid)).select(
        *PAIR_KEY, "hops", *counts
    )
    return with_status(questions, valid, per_pair).fillna(0.0, list(counts))


def find_bottlenecks(graph: TaskGraph, questions: DataFrame) -> DataFrame:
    """The tasks between start and goal that every path must pass, with their ``hops_from_start``.

    They all lie on any one shortest path. A stop of that path can be avoided exactly if a detour
    leaves the path before it and rejoins after it, so one sweep finds how far each stop can jump.
    """
    valid = filter_valid_questions(graph, questions)
    to_goal = find_shortest_paths_to_goals(valid, graph)
    routes = checkpoint(
        join_on_start(to_goal, count_questions_per_pair(valid)).filter(
            F.col("hops") > 1
        )
    )
    stops = routes.select(*PAIR_KEY, F.posexplode("path").alias("stop_no", "node"))
    edges = Lookup(_edges_toward_goal(graph, to_goal).drop("hops_left")).fan_out(
        routes.select(*PAIR_KEY), ["goal"]
    )
    edges = checkpoint(
        edges.join(stops.withColumnRenamed("node", "dst"), [*PAIR_KEY, "dst"], "left")
    )
    rejoins = F.col("stop_no").isNotNull()
    jumps = spread(
        edges.filter(rejoins).select(
            *PAIR_KEY, F.col("src").alias("node"), F.col("stop_no").alias("value")
        ),
        reverse_edges(Lookup(edges.filter(~rejoins).select(*PAIR_KEY, "src", "dst"))),
        F.max,
    )
    earlier_stops = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy("stop_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    passed = stops.join(jumps, [*PAIR_KEY, "node"]).withColumn(
        "farthest", F.max("value").over(earlier_stops)
    )
    unavoidable = passed.filter(F.col("farthest") == F.col("stop_no"))
    unavoidable = unavoidable.select(
        *PAIR_KEY, "node", F.col("stop_no").alias("hops_from_start")
    )
    return join_pair_results(valid, graph.tasks.named(unavoidable, task_id="node"))
