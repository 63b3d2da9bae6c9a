"""Test graph operators against hand-computed results, or against invariants where the result is not unique."""

import math
import random
import time
from collections import Counter
from contextlib import nullcontext
from functools import partial
from itertools import pairwise, permutations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.graphs import EXAMPLE_EDGES, ask, make_graph, find_reachable, build_adjacency
from tests.support import (
    assert_same_rows,
    make_table,
    to_rows,
    run_sql,
    run_concurrently,
)
from waypost.operators.graph.audit import audit_sequences
from waypost.operators.graph.components import with_components
from waypost.operators.graph.cycles import find_feedback_edges
from waypost.operators.graph.lineage import estimate_impact
from waypost.operators.graph.loading import parse_relations
from waypost.operators.graph.paths import RowLimitExceededError, count_paths, list_paths
from waypost.operators.graph.requirements import level_required
from waypost.operators.graph.sequences import list_sequences, sequence_table
from waypost.operators.graph.valid_orders import count_valid_orders
from waypost.operators.reshape import expand_step_columns
from waypost.plans import graph_sql, questions_sql
from waypost.plans.graph import break_dependency_cycles
from waypost.plans.questions import dependency_step_table, task_run_order
from waypost.sources.store import TableStore


def load_edges(data_dir):
    return [row[:2] for row in to_rows(run_sql(data_dir, graph_sql.LOAD_TASK_GRAPH))]


def run_operators(graph, questions, **operators):
    """Run the operators concurrently and return a future for each, whose ``result()`` returns its rows or raises."""
    return run_concurrently(
        {
            name: lambda op=op: to_rows(op(graph, questions))
            for name, op in operators.items()
        }
    )


@pytest.fixture(scope="module")
def example(spark):
    operators = {
        "paths": list_paths,
        "sequences": list_sequences,
        "audit": audit_sequences,
    }
    operators |= {
        "levels": level_required,
        "wide": partial(sequence_table, max_rows=108),
    }
    operators |= {"limited": partial(list_sequences, max_rows=107)}
    return run_operators(
        make_graph(spark, EXAMPLE_EDGES), ask(spark, ("73", "36")), **operators
    )


def test_example_finds_both_shortest_paths(example):
    assert sorted(row[1] for row in example["paths"].result()) == [
        "73,20,94,102,36",
        "73,20,97,102,36",
    ]


def test_example_sequences_cover_all_prerequisite_permutations(example):
    expected = [
        ",".join(str(task) for group in groups for task in group)
        for second_group in ([20], [20, 112])
        for groups in product(
            *map(permutations, ([21, 73, 100], second_group, [56, 94, 97], [102], [36]))
        )
    ]
    assert len(expected) == 108
    assert sorted(row[2] for row in example["sequences"].result()) == sorted(expected)


def test_example_wide_table_pads_shorter_sequences_with_nulls(example):
    assert Counter(row[-2:] for row in example["wide"].result()) == {
        ("36", None): 36,
        ("102", "36"): 72,
    }


def test_example_raises_when_row_limit_is_exceeded_by_one(example):
    with pytest.raises(RowLimitExceededError, match="108 rows"):
        example["limited"].result()


def test_example_audit_finds_one_third_of_sequences_valid(example):
    expected = [(1, "73,20,94,102,36", 36, 1, 0), (1, "73,20,97,102,36", 72, 0, 36)]
    assert_same_rows(example["audit"].result(), expected)


def test_example_levels_exclude_prerequisites_of_start_task(example):
    levels = [[21, 73, 100, 112], [20], [94, 97], [56], [102], [36]]
    expected = [
        (1, str(task), level) for level, tasks in enumerate(levels) for task in tasks
    ]
    assert_same_rows(example["levels"].result(), expected)


@pytest.fixture(scope="module")
def explosive(spark):
    """Build a graph that causes combinatorial explosion.

    It contains a layered DAG with a billion paths, tasks with 20 and 200 prerequisites, and a task whose
    200 prerequisites form a chain.
    """
    layers = [
        ["top"],
        *([f"{depth}.{i}" for i in range(3)] for depth in range(19)),
        ["bottom"],
    ]
    layer_edges = [
        edge for upper, lower in pairwise(layers) for edge in product(upper, lower)
    ]
    hub_edges = [
        (f"feeder {i}", f"hub {size}") for size in (20, 200) for i in range(size)
    ]
    chain_tasks = [f"link {i}" for i in range(200)]
    chain_edges = [
        *pairwise(chain_tasks),
        *((task, "chained hub") for task in chain_tasks),
    ]
    return make_graph(
        spark, [*layer_edges, *hub_edges, *chain_edges, ("feeder 1", "feeder 2")]
    )


def test_count_paths_does_not_enumerate_paths(spark, explosive):
    counts = count_paths(
        explosive, ask(spark, ("top", "bottom"), ("feeder 0", "hub 200"))
    )
    assert_same_rows(
        counts, [(1, "ok", 20, 3.0**19, 18.0**19), (2, "ok", 1, 1.0, math.inf)]
    )


def test_list_paths_fails_fast_on_path_explosion(spark, explosive):
    with pytest.raises(RowLimitExceededError):
        list_paths(
            explosive, ask(spark, ("top", "bottom")), shortest_only=False, max_rows=1000
        )


def test_hubs_can_be_audited_but_listing_exceeds_row_limit(spark, explosive):
    questions = ask(
        spark,
        ("feeder 0", "hub 20"),
        ("feeder 0", "hub 200"),
        ("link 0", "chained hub"),
    )
    futures = run_operators(
        explosive, questions, audit=audit_sequences, sequences=list_sequences
    )
    n_orderings = float(math.factorial(20))
    expected = [
        (1, "feeder 0,hub 20", n_orderings, 0, n_orderings / 2),
        (2, "feeder 0,hub 200", math.inf, 0, math.inf),
    ]
    expected += [(3, "link 0,chained hub", math.inf, 0, 1.0)]
    assert_same_rows(futures["audit"].result(), expected)
    with pytest.raises(RowLimitExceededError):
        futures["sequences"].result()


def test_dead_ends_do_not_count_towards_path_limit(spark):
    cycles = [
        edge
        for i in range(5)
        for edge in pairwise(["start", *(f"{i}.{step}" for step in range(9)), "start"])
    ]
    graph = make_graph(spark, [*cycles, ("start", "goal")])
    paths = list_paths(
        graph, ask(spark, ("start", "goal")), shortest_only=False, max_rows=1
    )
    assert to_rows(paths) == [(1, "start,goal", 1, True)]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=7))
def test_count_valid_orders_matches_brute_force(edges):
    for constraints in edges, [sorted(edge) for edge in edges if edge[0] != edge[1]]:
        expected = sum(
            all(order[src] < order[dst] for src, dst in constraints)
            for order in permutations(range(6))
        )
        assert count_valid_orders(6, constraints) == expected


def test_count_valid_orders_avoids_exhaustive_search_on_large_inputs():
    start_time = time.process_time()
    assert count_valid_orders(20, [(0, i) for i in range(1, 20)]) == float(
        math.factorial(19)
    )
    assert count_valid_orders(1000, list(pairwise(range(1000)))) == 1
    assert count_valid_orders(5000, [(0, i) for i in range(1, 5000)]) == math.inf
    ladder_edges = [
        *pairwise(range(30)),
        *pairwise(range(30, 60)),
        *((i, 30 + i) for i in range(30)),
    ]
    assert count_valid_orders(60, ladder_edges) == float(math.comb(60, 30) // 31)
    assert time.process_time() - start_time < 1


def test_wide_table_matches_sql_sequences(spark, awkward_dir):
    sequences = [
        (
            question_id,
            path,
            ",".join(filter(None, steps)),
            sum(step is not None for step in steps),
        )
        for question_id, path, *steps in to_rows(
            dependency_step_table(spark, awkward_dir)
        )
    ]
    assert_same_rows(
        sequences,
        to_rows(run_sql(awkward_dir, questions_sql.DEPENDENCY_STEP_SEQUENCES)),
    )


def test_wide_table_raises_instead_of_truncating_sequence(spark):
    sequences = spark.createDataFrame(
        [("a,b,c", 3)], "step_sequence STRING, n_steps INT"
    )
    with pytest.raises(PySparkException, match="more than 2 steps"):
        expand_step_columns(sequences, width=2).collect()


@pytest.mark.parametrize(
    "line, fails", [("a->b", False), (" ", False), ("a->b->c", True), ("a-> ", True)]
)
def test_malformed_lines_raise_in_fail_mode(spark, line, fails):
    with pytest.raises(ValueError, match="not a relation") if fails else nullcontext():
        parse_relations(
            make_table(spark, "relation_lines", [(1, line)]), on_malformed="fail"
        )


def test_run_order_is_topological_and_reports_cycles(spark, awkward_dir, tmp_path):
    blocked = dict(to_rows(run_sql(awkward_dir, questions_sql.CYCLE_BLOCKED_QUESTIONS)))
    required = [
        row
        for row in to_rows(run_sql(awkward_dir, questions_sql.REQUIRED_TASKS))
        if row[0] not in blocked
    ]

    order = to_rows(task_run_order(spark, awkward_dir, str(tmp_path)))

    assert sorted(row[:2] for row in order) == sorted(required)
    assert (
        dict(to_rows(TableStore(spark, str(tmp_path)).read("blocked_questions")))
        == blocked
        != {}
    )
    edges = load_edges(awkward_dir)
    for question_id in {row[0] for row in order}:
        task_steps = {
            task: step_no
            for question, task, step_no in order
            if question == question_id
        }
        assert sorted(task_steps.values()) == list(range(1, len(task_steps) + 1))
        assert all(
            task_steps[src] < task_steps[dst]
            for src, dst in edges
            if src in task_steps and dst in task_steps
        )


def assert_minimal_cuts(rows, edges):
    adjacency = build_adjacency(edges)
    assert sorted(row[:2] for row in rows) == sorted(
        (a, b) for a, b in edges if a in find_reachable(adjacency, b)
    )
    for src, _, component, _ in rows:
        assert component == min(
            task
            for task in find_reachable(adjacency, src)
            if src in find_reachable(adjacency, task)
        )
    removed = {(src, dst) for src, dst, _, is_removed in rows if is_removed}
    remaining_adjacency = build_adjacency(set(edges) - removed)
    for src, dst in edges:
        closes_cycle = src in find_reachable(remaining_adjacency, dst)
        assert closes_cycle == ((src, dst) in removed)


def test_feedback_edges_are_minimal_and_break_all_cycles(spark, awkward_dir):
    edges = load_edges(awkward_dir)
    shuffled = random.Random(0).sample(edges, len(edges))
    futures = run_concurrently(
        {
            "stored": lambda: to_rows(break_dependency_cycles(spark, awkward_dir)),
            "shuffled": lambda: to_rows(
                find_feedback_edges(make_graph(spark, shuffled))
            ),
        }
    )
    assert_minimal_cuts(futures["stored"].result(), edges)
    assert_same_rows(futures["shuffled"].result(), futures["stored"].result())


def test_feedback_edges_are_unchanged_when_component_exceeds_one_spark_task(
    spark, monkeypatch
):
    cliques = [
        list(permutations([f"{size}.{i}" for i in range(size)], 2))
        for size in (2, 3, 4)
    ]
    edges = [
        edge
        for clique in cliques
        for edge in [("hub", clique[0][0]), *clique, (clique[-1][0], "hub")]
    ]
    graph = make_graph(spark, edges)
    single_task_rows = to_rows(find_feedback_edges(graph))
    assert_minimal_cuts(single_task_rows, edges)
    monkeypatch.setattr("waypost.operators.graph.cycles.EDGES_PER_SEARCH", 8)
    assert_same_rows(find_feedback_edges(graph), single_task_rows)


def test_removes_only_the_back_edge_to_a_shared_root(spark):
    workflow_edges = [
        edge for i in range(50) for edge in pairwise(["root", f"job {i}", "report"])
    ]
    removed = find_feedback_edges(
        make_graph(spark, [*workflow_edges, ("report", "root")])
    ).filter("removed")
    assert to_rows(removed.select("src", "dst")) == [("report", "root")]


def test_impact_estimates_are_close_for_hubs_and_exact_for_small_counts(
    spark, awkward_dir
):
    fan_out = [
        edge
        for i in range(4000)
        for edge in [(f"team {i % 3}", f"job {i}"), (f"job {i}", f"report {i // 2}")]
    ]
    edges = (
        load_edges(awkward_dir)
        + fan_out
        + [("step 16", f"team {i}") for i in range(3)]
        + [("job 7", "step 9")]
    )
    adjacency = build_adjacency(edges)
    for task, n_direct, n_descendants in to_rows(
        estimate_impact(make_graph(spark, edges))
    ):
        assert n_direct == len(adjacency[task] - {task})
        assert n_descendants == pytest.approx(
            len(find_reachable(adjacency, task)) - 1, rel=0.06
        )


def test_connected_components_of_long_chains_spanning_partitions(spark, monkeypatch):
    monkeypatch.setattr("waypost.operators.graph.components._BATCHES_PER_CHUNK", 1)
    nodes = spark.range(120_000)
    edges = (
        nodes.filter("id % 40000 > 0")
        .selectExpr("id - 1 AS src", "id AS dst")
        .repartition(16)
    )
    components = (
        with_components(nodes, "id", edges)
        .groupBy("component")
        .agg(F.min("id"), F.count("*"))
    )
    assert_same_rows(
        components.drop("component"),
        [(min_id, 40_000) for min_id in (0, 40_000, 80_000)],
    )
