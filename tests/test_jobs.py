"""Test that jobs write the same tables when they are interrupted, rerun or reordered."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_table,
    to_rows,
    stop_at_commit,
)
from waypost.jobs import merges
from waypost.jobs.ingest import ingest_folder
from waypost.jobs.publish import publish_days, read_published
from waypost.jobs.staged import score_files
from waypost.operators.catalog import apply_changes
from waypost.operators.dedup import prepare_request_points
from waypost.plans.catalog import relabel_after_poi_changes
from waypost.plans.files import popularity_from_files
from waypost.plans.files_sql import POPULARITY_FROM_FILES
from waypost.sources.replay import as_stream
from waypost.sources.store import Append, Replace, TableStore, Upsert
from waypost.sources.tables import read_table
from waypost.streaming.requests import cleanup


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the same store, simulating a job restart."""
    return lambda: TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key STRING, value INT")


def test_upserts_and_deletes_by_nullable_key(reopen, pairs, monkeypatch):
    monkeypatch.setattr("waypost.sources.store.MAX_PENDING_UPSERTS", 2)
    batches = [
        ({"a": 1, None: 1, "b": 1}, []),
        ({None: 2}, ["a"]),
        ({"a": 3}, ["x"]),
        ({"c": 4}, [None]),
        ({}, ["b"]),
    ]
    expected = {}
    for upserted, deleted in batches:
        change = Upsert(
            pairs(*upserted.items()), ["key"], pairs(*((key, 0) for key in deleted))
        )
        reopen().commit("batch", table=change)
        expected = {
            key: value
            for key, value in {**expected, **upserted}.items()
            if key not in deleted
        }
        assert_same_rows(reopen().read("table"), expected.items())
    commits_read = {
        int(file.split("/")[-2].split("-")[0])
        for file in reopen().read("table").inputFiles()
    }
    assert commits_read == {
        0,
        3,
        4,
    }, "the first rows, three upserts folded into one, and the last"


def test_interrupted_commit_leaves_all_tables_unchanged(reopen, pairs):
    reopen().commit(
        "first", log=Append(pairs(("a", 1))), state=Replace(pairs(("a", 1)))
    )
    second_batch = {"log": Append(pairs(("b", 2))), "state": Replace(pairs(("b", 2)))}
    with stop_at_commit(1), pytest.raises(Stopped):
        reopen().commit("second", **second_batch)
    assert (
        to_rows(reopen().read("log")) == to_rows(reopen().read("state")) == [("a", 1)]
    )
    assert not reopen().has_batch("second")

    reopen().commit("second", **second_batch)
    assert_same_rows(reopen().read("log"), [("a", 1), ("b", 2)])
    assert_same_rows(reopen().read("state"), [("b", 2)])


def test_concurrent_writer_cannot_overwrite_commit(reopen, pairs):
    first_writer, second_writer = reopen(), reopen()
    first_writer.commit("first", table=Append(pairs(("a", 1))))
    with pytest.raises(FileExistsError):
        second_writer.commit("second", table=Append(pairs(("b", 2))))


def test_ingest_quarantines_invalid_lines_and_skips_loaded_files(reopen, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The invalid lines are synthetic test data.
    files = {
        "a.csv": "_ID,Latitude,Longitude\n1,0,0\n\nx,0,0\n2,0\n",
        "b.csv": "Longitude,_ID,Latitude\r\n5,3,4\r\n",
    }
    for name in ("a.csv", "a.csv", "b.csv"):
        (input_dir / name).write_bytes(files[name].encode())
        ingest_folder(reopen(), str(input_dir))

    requests = reopen().read("requests").select("line_no", "request_id", "latitude")
    assert_same_rows(requests, [(2, 1, "0"), (2, 3, "4")])
    assert_same_rows(
        reopen().read("quarantine").drop("file_id"),
        [(4, "x,0,0", "bad_id"), (5, "2,0", "malformed")],
    )


def test_staged_run_resumes_after_interruption_at_each_stage(
    spark, awkward_dir, reopen, tmp_path
):
    for stage_no in range(5):
        with stop_at_commit(stage_no), pytest.raises(Stopped):
            popularity_from_files(spark, awkward_dir, reopen().path)

    def fail_on_read():
        raise AssertionError("the input was opened although its stage was finished")

    scores = score_files(reopen(), fail_on_read, read_table(spark, awkward_dir, "pois"))

    assert_matches_sql(scores, awkward_dir, POPULARITY_FROM_FILES)
    for table in (
        "requests",
        "quarantine",
        "cleaned",
        "labels",
        "statistics",
        "scores",
    ):
        assert (
            len(list((tmp_path / "store" / table).iterdir())) == 2
        ), "one stopped attempt and one finished"


def test_request_merges_are_order_independent_idempotent_and_atomic(spark, reopen):
    def make_requests(**ids_by_city):
        rows = [
            (request_id, None, None, "", None, city, None, None, "")
            for city, request_id in ids_by_city.items()
        ]
        return make_table(spark, "requests", rows)

    log = (make_requests(a=5, b=5, c=5), "log")
    early = (make_requests(b=9, d=9), "files")
    late = (make_requests(c=1, d=1), "files")
    merges.merge_requests(reopen(), *late)
    with stop_at_commit(1), pytest.raises(Stopped):
        merges.merge_requests(reopen(), *log)
    assert merges.read_stored_requests(reopen()).count() == 2

    for batch in (log, early, late):
        merges.merge_requests(reopen(), *batch)
    assert_same_rows(
        merges.read_stored_requests(reopen()).select("city", "request_id", "found_in"),
        [("a", 5, "log"), ("b", 5, "both"), ("c", 1, "both"), ("d", 1, "files")],
    )


def test_stale_upsert_does_not_restore_deleted_poi(spark, reopen):
    monday = datetime(2025, 3, 3)
    friday = datetime(2025, 3, 7)
    first = [
        (1, friday, "A", "delete", None, None),
        (5, monday, "B", "upsert", "5", "5"),
        (9, None, "C", None, "", ""),
    ]
    second = [
        (2, monday, "A", "upsert", "2", "2"),
        (4, monday, "B", "upsert", "4", "4"),
    ]
    for changes in (first, second, first):
        merges.initialize_catalog(
            reopen(), make_table(spark, "pois", [("A", "0", "0"), ("C", "1", "1")])
        )
        merges.merge_changes(reopen(), make_table(spark, "poi_changes", changes))
        assert_same_rows(
            merges.read_stored_catalog(reopen()),
            [("B", "5", "5", 5), ("C", "1", "1", None)],
        )
    assert to_rows(reopen().read("quarantine").select("change_id", "reason")) == [
        (9, "no_time")
    ]


def test_incremental_label_refresh_matches_full_recompute(
    spark, awkward_dir, reopen, tmp_path
):
    relabel_after_poi_changes(spark, awkward_dir, reopen().path)
    requests, *poi_tables = (
        read_table(spark, awkward_dir, name)
        for name in ("requests", "poi_catalog", "poi_changes")
    )
    fresh_store = TableStore(spark, str(tmp_path / "fresh"))
    merges.store_labels(
        fresh_store, prepare_request_points(requests), apply_changes(*poi_tables)
    )
    assert_same_rows(reopen().read("labels"), fresh_store.read("labels"))


def test_republishing_overwrites_only_selected_partitions(spark, tmp_path):
    timestamps = [datetime(2025, 3, 3, 23, 59), datetime(2025, 3, 4), None]
    labelled = spark.createDataFrame(
        [(ts, "old") for ts in timestamps], "ts TIMESTAMP_NTZ, poi_id STRING"
    )
    publish_days(labelled, str(tmp_path))
    original_files = sorted((tmp_path / "request_date=2025-03-03").iterdir())

    published = publish_days(
        labelled.withColumn("poi_id", F.lit("new")),
        str(tmp_path),
        [date(2025, 3, 4), None],
    )

    assert_same_rows(
        published.drop("ts"),
        [("old", date(2025, 3, 3)), ("new", date(2025, 3, 4)), ("new", None)],
    )
    assert sorted((tmp_path / "request_date=2025-03-03").iterdir()) == original_files


def test_republishing_without_rows_clears_partition_until_repopulated(spark, tmp_path):
    timestamps = [datetime(2025, 3, 3), datetime(2025, 3, 4), None]
    labelled = spark.createDataFrame(
        [(ts, "A") for ts in timestamps], "ts TIMESTAMP_NTZ, poi_id STRING"
    )
    publish_days(labelled, str(tmp_path))
    original_files = sorted((tmp_path / "request_date=2025-03-03").iterdir())

    for _ in range(2):
        published = publish_days(
            labelled.limit(0), str(tmp_path), [date(2025, 3, 4), date(2025, 3, 5), None]
        )
        assert (
            to_rows(published.select("ts"))
            == to_rows(read_published(spark, str(tmp_path))[["ts"]])
            == [(timestamps[0],)]
        )

    assert sorted((tmp_path / "request_date=2025-03-03").iterdir()) == original_files
    assert_same_rows(
        publish_days(labelled, str(tmp_path), [None]).select("ts"),
        [(timestamps[0],), (None,)],
    )


def test_deduplication_keeps_distinct_requests_with_colliding_hashes(
    spark, reopen, tmp_path
):
    # These synthetic user agents collide under xxhash64 for most seeds.
    user_agents = [
        f"{head}{'x' * 24},{{vmIKR{tail}{'x' * 24}"
        for head, tail in [("x^n8Tz)t", "6"), ("x^nva>(g", "]")]
    ]
    payloads = [
        (None, device, None, None, None, "1", "2", agent)
        for device in range(100)
        for agent in user_agents
    ]
    ambiguous_fields = [
        ("a", "b", None),
        ("ab", "", None),
        (None, "a", "b"),
        ("-", "a", "b"),
        ("1:a", "b", None),
    ]
    payloads += [
        (datetime(2025, 3, 9, 2, 30, 0, micros), 1, *fields, "1", "2", "")
        for fields in ambiguous_fields
        for micros in (0, 1)
    ]
    requests = make_table(
        spark,
        "requests",
        [(request_id, *payload) for request_id, payload in enumerate(payloads * 2)],
    )

    merges.merge_requests(reopen(), requests, "log")
    streamed = (
        cleanup(as_stream(requests, 1))
        .catch_up(TableStore(spark, str(tmp_path / "streamed")))
        .read("requests")
    )

    assert (
        prepare_request_points(requests).count()
        == merges.read_stored_requests(reopen()).count()
        == streamed.count()
        == 210
    )
