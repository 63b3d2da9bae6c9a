"""Test the shuffle and materialization volume of jobs on graphs that are too large to broadcast."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.awkward import write_tables
from tests.graphs import ask, make_graph
from tests.support import (
    assert_same_rows,
    capture_materializations,
    capture_materializations_by_task,
    spark_setting,
)
from waypost.operators.graph.paths import list_paths
from waypost.operators.graph.traversal import HOPS_PER_JOB, reach, reach_twice
from waypost.plans.listing import discover_queries
from waypost.runtime.skew import Lookup
from waypost.sources.store import Replace, TableStore
from waypost.streaming.tasks import _apply_count_deltas


@pytest.fixture(scope="module", autouse=True)
def nothing_is_broadcast(spark):
    with pytest.MonkeyPatch.context() as patch, spark_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        patch.setattr("waypost.runtime.skew.BROADCAST_BYTES", -1)
        yield


def count_search_shuffles(spark, search_fn, capsys):
    """Count the shuffles in the first job of a search over a chain graph."""
    edges = Lookup(spark.range(HOPS_PER_JOB).selectExpr("id AS src", "id + 1 AS dst"))
    seeds = spark.range(2).selectExpr("id AS origin", "id AS node")
    _, materializations = capture_materializations(lambda: search_fn(seeds, edges))
    first_job_df = [m.frame for m in materializations if "hops" in m.table.columns][1]
    first_job_df.collect()
    first_job_df.explain()
    return len(
        re.findall(
            r"- Exchange hashpartitioning",
            capsys.readouterr().out.split("Initial Plan")[0],
        )
    )


def test_search_shuffles_once_per_hop(spark, capsys):
    # Allow three extra shuffles for the inputs: the edges, the frontier and the visited set.
    assert (
        HOPS_PER_JOB <= count_search_shuffles(spark, reach, capsys) <= HOPS_PER_JOB + 3
    )


def test_searches_continue_after_repartitioning_at_high_fan_in_node(spark, monkeypatch):
    monkeypatch.setattr("waypost.operators.graph.traversal._EDGES_PER_TASK", 20)
    edges = spark.range(103).selectExpr(
        "id AS src", "IF(id IN (100, 101), id + 1, 100) AS dst"
    )
    reached = reach(
        spark.range(100).selectExpr("id AS origin", "id AS node"), Lookup(edges)
    )
    assert_same_rows(
        reached.filter("hops > 0"),
        [(origin, 99 + n, n) for origin in range(100) for n in (1, 2, 3)],
    )


def test_multi_source_search_shuffles_once_per_hop(spark, capsys):
    n_shuffles = count_search_shuffles(
        spark,
        partial(reach_twice, allowed=F.col("next_node") != F.col("origin")),
        capsys,
    )
    assert HOPS_PER_JOB <= n_shuffles <= HOPS_PER_JOB + 3


EXPECTED_CHAIN_ROW_COUNTS = {
    "all_task_paths": 1,
    "audit_step_sequences": 1,
    "dependency_step_table": 1,
    "prerequisite_orderings": 5,
    "dependency_step_sequences": 1,
    "shortest_task_paths": 1,
    "path_vertices": 5,
}


@pytest.fixture(scope="module")
def along_a_chain(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("chain"),
        task_lists=[(1, "0,1,2,3,4,5")],
        relation_lines=[(i, f"{i}->{i + 1}") for i in range(5)],
        questions=[(1, "0", "5")],
    )
    return capture_materializations_by_task(
        {
            name: partial(discover_queries()[name], spark, data_dir)
            for name in EXPECTED_CHAIN_ROW_COUNTS
        }
    )


@pytest.mark.parametrize("name", EXPECTED_CHAIN_ROW_COUNTS)
def test_short_path_is_traversed_in_a_single_pass(along_a_chain, name):
    result, materializations = along_a_chain[name]
    assert result.count() == EXPECTED_CHAIN_ROW_COUNTS[name]
    assert (
        sum(
            m.table.filter("size(path) > 1").count()
            for m in materializations
            if "closest" in m.table.columns
        )
        == 1
    )


@pytest.fixture(scope="module")
def amid_other_work(spark, tmp_path_factory):
    """Run queries from task 3 to task 5 on a chain from 0 to 5 with a side branch, plus 100 unrelated edges."""
    edges = [
        *((str(i), str(i + 1)) for i in range(5)),
        ("side", "4"),
        *((f"x{i}", f"y{i}") for i in range(100)),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("other_work"),
        task_lists=[(1, ",".join(task for edge in edges for task in edge))],
        relation_lines=list(enumerate(map("->".join, edges))),
        questions=[(1, "3", "5")],
    )
    names = [
        "audit_step_sequences",
        "dependency_step_table",
        "prerequisite_orderings",
        "shortest_task_paths",
    ]
    return capture_materializations_by_task(
        {name: partial(discover_queries()[name], spark, data_dir) for name in names}
    )


def find_tables_with_columns(materializations, *columns):
    return [m.table for m in materializations if set(columns) <= set(m.table.columns)]


def test_audit_does_not_duplicate_path_per_step(amid_other_work):
    result, materializations = amid_other_work["audit_step_sequences"]
    assert_same_rows(result, [(1, "3,4,5", 2.0, 0, 2.0)])
    assert find_tables_with_columns(
        materializations, "stop_no"
    ) and not find_tables_with_columns(materializations, "stop_no", "task_path")


def test_filtered_lookup_keeps_all_matches_including_duplicates(spark):
    lookup = Lookup(spark.range(1000).selectExpr("id % 500 AS key"))
    assert_same_rows(
        lookup.narrowed_to(spark.range(498, 502).toDF("key")).table,
        [(498,), (499,)] * 2,
    )


def test_step_table_does_not_duplicate_path_per_step(amid_other_work):
    result, materializations = amid_other_work["dependency_step_table"]
    assert_same_rows(
        result,
        [(1, "3,4,5", "3", "side", "4", "5"), (1, "3,4,5", "side", "3", "4", "5")],
    )
    assert find_tables_with_columns(
        materializations, "stop_no"
    ) and not find_tables_with_columns(materializations, "stop_no", "task_path")


def test_orderings_are_not_joined_to_full_edge_or_task_tables(amid_other_work):
    result, materializations = amid_other_work["prerequisite_orderings"]
    assert_same_rows(result, [("4", "3,side"), ("4", "side,3"), ("5", "4")])
    tasks = find_tables_with_columns(materializations, "task_id", "node")[0]
    edges = find_tables_with_columns(materializations, "src", "dst")[0]
    for df in [
        result,
        *(m.frame for m in materializations if "stop_no" in m.table.columns),
    ]:
        assert {*tasks.inputFiles(), *edges.inputFiles()}.isdisjoint(df.inputFiles())


def test_edges_are_deduplicated_without_extra_shuffle(spark, capsys):
    graph, materializations = capture_materializations(
        lambda: make_graph(spark, [("a", "b"), ("b", "c"), ("a", "b")])
    )
    assert_same_rows(
        graph.tasks.named(graph.edges.table, src="src", dst="dst"),
        [("a", "b"), ("b", "c")],
    )
    materializations[-1].frame.explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", capsys.readouterr().out
    )
    assert shuffle_keys and not any(
        "src" in keys and "dst" in keys for keys in shuffle_keys
    )


def test_questions_are_not_joined_to_full_task_table(along_a_chain):
    _, materializations = along_a_chain["dependency_step_sequences"]
    valid_questions = next(
        m.frame for m in materializations if ("start", "bigint") in m.table.dtypes
    )
    assert set(
        find_tables_with_columns(materializations, "task_id", "node")[0].inputFiles()
    ).isdisjoint(valid_questions.inputFiles())


def test_steps_beyond_farthest_start_are_not_materialized(amid_other_work):
    result, materializations = amid_other_work["shortest_task_paths"]
    assert_same_rows(result, [(1, "3,4,5", 2)])
    assert [
        steps.count()
        for steps in find_tables_with_columns(materializations, "n_choices")
    ] == [2]


def test_list_paths_handles_near_far_and_disconnected_starts_for_one_goal(spark):
    graph = make_graph(
        spark,
        [
            tuple(edge)
            for edge in ("za", "ab", "ac", "bc", "bd", "cd", "de", "ea", "xy")
        ],
    )
    paths = list_paths(
        graph,
        ask(
            spark,
            ("a", "e"),
            ("c", "e"),
            ("e", "e"),
            ("x", "e"),
            ("y", "y"),
            ("a", "z"),
        ),
    )
    expected = [(1, "a,b,d,e"), (1, "a,c,d,e"), (2, "c,d,e"), (3, "e"), (5, "y")]
    assert_same_rows(paths.select("question_id", "task_path"), expected)


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_last_active_searches_do_not_scan_full_edge_table(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("waypost.runtime.skew.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("waypost.operators.graph.traversal._EDGES_PER_TASK", 500)
    length = 2 * HOPS_PER_JOB
    cycle_edges = Lookup(
        spark.range(50 * length).selectExpr(
            "id AS src", f"id - id % {length} + (id + 1) % {length} dst"
        )
    )
    reached, materializations = capture_materializations(
        lambda: reach(
            spark.range(1).selectExpr("id AS origin", "id AS node"), cycle_edges
        )
    )
    assert_same_rows(reached, [(0, node, node) for node in range(length)])
    assert set(cycle_edges.table.inputFiles()).isdisjoint(
        materializations[-1].frame.inputFiles()
    )


def test_list_paths_handles_goals_with_few_and_many_steps(spark, monkeypatch):
    monkeypatch.setattr("waypost.operators.graph.paths._STEPS_PER_WALK", 4)
    monkeypatch.setattr("waypost.operators.graph.paths._WALKS_PER_TASK", 2)
    graph = make_graph(
        spark, [("a", "b"), ("b", "a"), ("a", "c"), ("b", "c"), ("c", "d")]
    )
    paths = list_paths(
        graph,
        ask(spark, ("a", "c"), ("b", "c"), ("c", "c"), ("a", "d")),
        shortest_only=False,
    )
    expected = [
        (1, "a,c"),
        (1, "a,b,c"),
        (2, "b,c"),
        (2, "b,a,c"),
        (3, "c"),
        (4, "a,c,d"),
        (4, "a,b,c,d"),
    ]
    assert_same_rows(paths.select("question_id", "task_path"), expected)


def test_count_deltas_are_computed_once_per_batch(spark, tmp_path):
    tasks = make_graph(spark, [("a", "b")]).tasks
    store = TableStore(spark, str(tmp_path))
    unit_counts = tasks.table.selectExpr(
        "*", "1L AS n_ancestors", "1L AS n_descendants"
    )
    store.commit("first", impact=Replace(unit_counts.drop("node")))
    deltas = unit_counts.drop("task_id")
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(batch.num_rows)
            yield batch

    assert_same_rows(
        _apply_count_deltas(store, tasks, deltas.mapInArrow(count_rows, deltas.schema)),
        [("a", 2, 2), ("b", 2, 2)],
    )
    assert n_computed.value == 2
