"""Test that streaming jobs recover from failures around commits and match the equivalent batch results."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    make_table,
    to_rows,
    run_sql,
    run_concurrently,
    stop_at_commit,
)
from waypost.operators.graph.loading import TaskIndex
from waypost.plans import inputs, popularity_sql, questions_sql, streams_sql
from waypost.plans.streams import stream_answer_questions, stream_cleanup_requests
from waypost.sources.replay import as_stream
from waypost.sources.store import TableStore
from waypost.sources.tables import SCHEMAS, read_table
from waypost.sources.text_files import scan_lines
from waypost.streaming import requests, tasks
from waypost.streaming.alerts import outlier_alerts
from waypost.streaming.popularity import popularity_board

# Reference SQL for each job's output table, limited to the columns that do not depend on arrival order.
EXPECTED_SQL = {
    "answers": f"SELECT question_id, status, hops FROM ({questions_sql.STEP_SEQUENCE_COUNTS})",
    "impact": streams_sql.STREAM_TASK_IMPACT,
    "board": streams_sql.STREAM_POI_POPULARITY,
    "visits": streams_sql.STREAM_POI_VISITS,
    "hours": streams_sql.STREAM_POI_HOURLY_TRAFFIC,
    "statistics": streams_sql.STREAM_POI_DENSITY,
    "labels": streams_sql.STREAM_LABEL_REQUESTS,
    "requests": f"SELECT * EXCLUDE (request_id) FROM ({popularity_sql.CLEANUP_REQUESTS})",
}


def build_alert_stream(spark, input_dir):
    # The file contents, including the malformed lines, are synthetic.
    files = [
        "_ID,Latitude,Longitude\n1,3,4\n2,0,6\nx,0,9\n",
        "Longitude,Latitude,_ID\r\n0,10,3\r\n",
        "a,b\n4,0\n",
    ]
    for i, text in enumerate(files):
        (input_dir / f"{i}.csv").write_bytes(text.encode())
    return outlier_alerts(
        scan_lines(spark.readStream.option("maxFilesPerTrigger", 1), str(input_dir)),
        make_table(spark, "pois", [("A", "0", "0"), ("new", "20", "0")]),
        spark.createDataFrame([("A", 5.0)], ["poi_id", "threshold"]),
    )


@pytest.fixture(scope="module")
def interrupted(spark, awkward_dir, tmp_path_factory):
    """Return each job's store after recovering from failures just after its first commit and just before its second."""
    load_table = partial(read_table, spark, awkward_dir)
    request_stream = as_stream(load_table("requests"))
    pois = load_table("pois")
    jobs = {
        "answers": tasks.answers(
            as_stream(load_table("questions"), 2), inputs.load_graph(spark, awkward_dir)
        ),
        "impact": tasks.task_impact(
            as_stream(load_table("relation_lines"), 2),
            TaskIndex(load_table("task_lists")),
        ),
        "board": popularity_board(request_stream, pois),
        "alerts": build_alert_stream(spark, tmp_path_factory.mktemp("inbox")),
        "visits": requests.visits(request_stream, pois),
        "hours": requests.hourly_traffic(request_stream, pois),
        "statistics": requests.density(request_stream, pois),
        "labels": requests.labels(request_stream, pois),
        "requests": requests.cleanup(request_stream),
    }
    store_dir = tmp_path_factory.mktemp("streams")

    def run_job(name):
        return jobs[name].catch_up(TableStore(spark, str(store_dir / name)))

    for injected_failure in (stop_at_commit(0, after=True), stop_at_commit(1)):
        with injected_failure:
            for future in run_concurrently(
                {name: partial(run_job, name) for name in jobs}
            ).values():
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    future.result()
    return run_concurrently({name: partial(run_job, name) for name in jobs})


@pytest.mark.parametrize("table", EXPECTED_SQL)
def test_restart_does_not_lose_or_duplicate_rows(interrupted, awkward_dir, table):
    actual = interrupted[table].result().read(table)
    expected = run_sql(awkward_dir, EXPECTED_SQL[table])
    assert_same_rows(actual.select(*expected.column_names), to_rows(expected))


def test_alerts_and_quarantined_lines_are_written_exactly_once(interrupted):
    store = interrupted["alerts"].result()
    expected_alerts = [
        (3, 2, "A", 6.0, 5.0),
        (2, 3, "A", 10.0, 5.0),
        (2, 3, "new", 10.0, None),
    ]
    assert_same_rows(store.read("alerts").drop("file_id"), expected_alerts)
    assert_same_rows(
        store.read("quarantine").drop("file_id"),
        [(4, "x,0,9", "bad_id"), (2, "4,0", "bad_header")],
    )


def test_late_request_merges_two_stored_visits(spark, tmp_path):
    def ts(minutes):
        return datetime(2025, 3, 9, 1, 50) + timedelta(minutes=minutes)

    def ingest_requests(*minutes):
        rows = [
            (minute, ts(minute), 7, None, None, None, "0", "0.05", None)
            for minute in minutes
        ]
        make_table(spark, "requests", rows).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        stream = spark.readStream.schema(SCHEMAS["requests"]).parquet(
            str(tmp_path / "inbox")
        )
        job = requests.visits(stream, make_table(spark, "pois", [("A", "0", "0")]))
        return (
            job.catch_up(TableStore(spark, str(tmp_path / "store")))
            .read("visits")
            .drop("device_id", "poi_id")
        )

    assert_same_rows(
        ingest_requests(0, 60, 91),
        [(ts(0), ts(0), 1), (ts(60), ts(60), 1), (ts(91), ts(91), 1)],
    )
    assert_same_rows(ingest_requests(30, 60), [(ts(0), ts(60), 3), (ts(91), ts(91), 1)])


def test_late_edge_writes_only_new_edge_and_changed_counts(spark, tmp_path):
    task_index = TaskIndex(make_table(spark, "task_lists", [(1, "a,b,c,d,x,y")]))

    def ingest_relations(*lines):
        make_table(spark, "relation_lines", [*enumerate(lines)]).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        stream = spark.readStream.schema(SCHEMAS["relation_lines"]).parquet(
            str(tmp_path / "inbox")
        )
        return tasks.task_impact(stream, task_index).catch_up(
            TableStore(spark, str(tmp_path / "store"))
        )

    ingest_relations("a->b", "c->d", "x->y")
    changed_rows = [("a", 0, 3), ("b", 1, 2), ("c", 2, 1), ("d", 3, 0)]
    assert_same_rows(
        ingest_relations("b->c", "x->y").read("impact"),
        [*changed_rows, ("x", 0, 1), ("y", 1, 0)],
    )
    row_counts = {
        path.parent.name: spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("store/*/*1-*/")
    }
    assert row_counts == {"edges": 1, "impact": len(changed_rows)}


def test_streaming_deduplication_keeps_one_source_row_per_request(spark, awkward_dir):
    deduped_rows = to_rows(stream_cleanup_requests(spark, awkward_dir))
    source_rows = set(to_rows(read_table(spark, awkward_dir, "requests")))
    assert set(deduped_rows) <= source_rows
    assert_same_rows(
        [row[1:] for row in deduped_rows], {row[1:] for row in source_rows}
    )


def test_streaming_answers_include_shortest_path_and_required_task_count(
    spark, awkward_dir
):
    shortest_paths = set(
        to_rows(run_sql(awkward_dir, questions_sql.SHORTEST_TASK_PATHS))
    )
    question_ids = [
        question_id
        for question_id, _ in to_rows(
            run_sql(awkward_dir, questions_sql.REQUIRED_TASKS)
        )
    ]

    answers = to_rows(stream_answer_questions(spark, awkward_dir))

    assert_same_rows(
        [row[:3] for row in answers],
        to_rows(run_sql(awkward_dir, EXPECTED_SQL["answers"])),
    )
    for question_id, status, hops, task_path, n_required in answers:
        assert (
            (question_id, task_path, hops) in shortest_paths
            if status == "ok"
            else task_path is None
        )
        assert n_required == (
            None if status == "invalid" else question_ids.count(question_id)
        )
