"""Test query plans, skew handling and checkpointing behaviour that only matter at scale."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.graphs import ask, make_graph
from tests.support import assert_same_rows, nothing_is_small, spark_setting
from waypost.operators.graph import paths, requirements
from waypost.operators.graph.questions import join_pair_results, filter_valid_questions
from waypost.operators.graph.traversal import reach_twice
from waypost.operators.labelling import (
    index_pois,
    label_with_ties,
    filter_valid_coordinates,
)
from waypost.operators.windows import with_next_value, with_rank
from waypost.plans.popularity import analyze_poi_density
from waypost.plans.reports import sample_requests_per_poi
from waypost.runtime.checkpoints import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_result,
    get_checkpoint_dir,
    short_lived_pins,
    release_checkpoints,
)
from waypost.runtime.skew import Lookup, salted_join
from waypost.sources.tables import read_table


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def assert_balanced_partitions(df, n_rows):
    """Assert that ``df`` has ``n_rows`` rows and no partition holds more than a quarter of them."""
    counts = count_rows_per_partition(df)
    assert sum(counts) == n_rows and max(counts) <= n_rows / 4


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request, spark, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr("waypost.runtime.skew.BROADCAST_BYTES", -1)
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, of which a third have the hot key 0 and about a tenth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 500)
    return spark.range(3000, numPartitions=16).withColumn("key", key)


def test_labelling_with_few_pois_avoids_shuffles_and_python_udfs(
    spark, sample_dir, capsys
):
    points_df = filter_valid_coordinates(read_table(spark, sample_dir, "requests"))
    labelled_df = label_with_ties(
        points_df, index_pois(read_table(spark, sample_dir, "pois"))
    )
    plan = get_explain_output(labelled_df.select("poi_id"), capsys)
    assert not re.search(r"\bExchange|Python|Cartesian|NestedLoop", plan)
    assert "ReadSchema: struct<latitude:string,longitude:string>" in plan


def test_density_analysis_shuffles_twice_without_text_columns(
    spark, sample_dir, capsys
):
    exchanges = re.findall(
        r"\) Exchange\nInput.*",
        get_explain_output(analyze_poi_density(spark, sample_dir), capsys),
    )
    assert len(exchanges) == 2
    assert not re.search("user_agent|city", "".join(exchanges))


def test_sampling_applies_group_limit_before_shuffle(spark, sample_dir, capsys):
    assert "row_number(), 100, Partial" in get_explain_output(
        sample_requests_per_poi(spark, sample_dir), capsys
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(600).select(
        (F.col("id") % 300).cast("int").alias("key"), F.col("id").alias("value")
    )
    with nothing_is_small(spark):
        assert_same_rows(
            salted_join(skewed, lookup_df, ["key"], how),
            skewed.join(lookup_df, "key", how),
        )


def test_salted_join_spreads_identical_rows_across_partitions(spark, skewed):
    with nothing_is_small(spark), spark_setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = salted_join(
            skewed.select("key"), spark.range(500).toDF("key"), ["key"]
        )
        counts = (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter("key = 0")
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(row["count"] for row in counts) >= 1000
    assert max(row["count"] for row in counts) < 400


def test_salted_join_splits_hot_key_from_single_partition(spark):
    hot_key_df = spark.range(3000, numPartitions=1).withColumn(
        "key", F.col("id") - F.col("id") % 5000
    )
    with nothing_is_small(spark), spark_setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        assert_balanced_partitions(
            salted_join(hot_key_df, spark.range(500).toDF("key"), ["key"]), 3000
        )


def test_fan_out_matches_plain_join(spark, skewed, either_route):
    lookup_df = skewed.filter("id < 60").toDF("other", "key")
    assert_same_rows(
        Lookup(lookup_df).fan_out(skewed, ["key"]), skewed.join(lookup_df, "key")
    )


def test_skewed_goal_is_balanced_across_partitions(spark, either_route):
    edges = [(f"feeder {i}", "goal") for i in range(1500)]
    graph = make_graph(spark, edges)
    valid_df = filter_valid_questions(graph, ask(spark, *edges))
    distances_df = paths.find_distances_to_goals(
        requirements.collect_search_goals(valid_df), graph
    )
    assert_balanced_partitions(
        requirements.exclude_completed_tasks(valid_df, distances_df), 1500 * 1501
    )

    pair_cols = {"start": F.lit(1), "goal": F.lit(2)}
    questions_df, results_df = (
        checkpoint(spark.range(900).toDF(name).withColumns(pair_cols))
        for name in ("question_id", "node")
    )
    assert_balanced_partitions(join_pair_results(questions_df, results_df), 900 * 900)


def test_paths_through_bottleneck_node_are_balanced_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("waypost.runtime.skew.BROADCAST_BYTES", -1)
    starts = [f"start {i}" for i in range(2000)]
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        graph = make_graph(
            spark, [*((start, "gate") for start in starts), ("gate", "goal")]
        )
        valid_df = filter_valid_questions(
            graph, ask(spark, *((start, "goal") for start in starts))
        )
        distances_df = paths.find_distances_to_goals(valid_df, graph)
        with spark_setting(spark, "spark.sql.adaptive.enabled", "false"):
            paths_df = paths.enumerate_paths(graph, valid_df, distances_df)
    rows_per_file = [
        row["count"] for row in paths_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 2000 and max(rows_per_file) <= 500


def test_multi_source_search_keeps_two_rows_per_node(spark):
    edges = spark.range(1, 300).selectExpr(
        "id AS src", "IF(id < 280, 280, id + 1) AS dst"
    )
    reached = reach_twice(
        spark.range(1, 280).selectExpr("0 AS search", "id AS node"),
        Lookup(edges),
        F.lit(True),
    )
    assert_same_rows(
        reached.filter("hops > 0").groupBy("node", "hops").count(),
        [(279 + n, n, 2) for n in range(1, 22)],
    )


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr("waypost.runtime.skew.BROADCAST_BYTES", 10_000)
    assert Lookup(spark.range(1000)).is_small
    assert not Lookup(
        spark.range(1).select(
            F.array(F.struct(F.lit("x" * 20_000).alias("a"))).alias("wide")
        )
    ).is_small


def test_bucketed_windows_match_plain_windows(spark, skewed):
    window = Window.partitionBy("key").orderBy("id")
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_same_rows(
            with_next_value(skewed, ["key"], "id", "next"),
            skewed.select("*", F.lead("id").over(window)),
        )
        assert_same_rows(
            with_rank(skewed, ["key"], ["id"], "rank"),
            skewed.select("*", F.rank().over(window)),
        )
        global_rank = F.rank().over(Window.orderBy("key"))
        assert_same_rows(
            with_rank(skewed, [], ["key"], "rank"), skewed.select("*", global_rank)
        )


def test_checkpoint_scope_deletes_only_its_own_checkpoints(spark):
    outer_df = checkpoint(spark.range(3))
    with short_lived_pins(spark):
        (file,) = checkpoint(outer_df.coalesce(1)).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists()
    assert outer_df.count() == checkpoint(outer_df).count() == 3


def test_release_checkpoints_ignores_non_checkpoint_dataframes(spark):
    checkpointed_df = checkpoint(spark.range(3, numPartitions=1))
    (file,) = checkpointed_df.inputFiles()
    release_checkpoints(spark.read.parquet(file))
    assert Path(urlparse(file).path).exists()
    release_checkpoints(checkpointed_df)
    assert not Path(urlparse(file).path).exists()


def test_checkpoint_result_deletes_only_intermediate_checkpoints(spark):
    input_df = checkpoint(spark.range(3, numPartitions=1))
    intermediate_files = []

    def job():
        doubled_df = checkpoint(input_df.union(input_df))
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df.filter("id > 0")

    result_df = checkpoint_result(spark, job)
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )
    assert (input_df.count(), result_df.count()) == (3, 4)


def test_checkpoints_are_written_to_checkpoint_dir(spark):
    df, n_rows = checkpoint_and_count(spark.range(5))
    assert n_rows == df.count() == 5
    assert df.inputFiles() and all(
        get_checkpoint_dir(spark) in file for file in df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
