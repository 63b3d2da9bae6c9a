"""Test the source readers against files on disk. All file contents, including malformed lines, are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.support import assert_same_rows, make_table, to_rows, spark_setting
from waypost.operators.dedup import deduplicate_requests
from waypost.operators.graph.loading import (
    count_mentions,
    build_edges,
    get_distinct_task_ids,
    find_rejected_relations,
)
from waypost.operators.reshape import trim_headers, union_allow_missing
from waypost.sources.csv_files import (
    CsvOptions,
    read_csv,
    read_poi_csv,
    read_request_csv,
    write_csv,
)
from waypost.sources.readers import read_input
from waypost.sources.replay import split_into_batches, stream_table
from waypost.sources.tables import read_table
from waypost.sources.text_files import read_lines, read_relation_lines, read_task_lists


def write_files(path, **files):
    path.mkdir(exist_ok=True)
    for name, text in files.items():
        (path / f"{name} [1] {{a,b}} 100%.csv").write_bytes(text.encode())
    return str(path)


def test_read_csv_trims_headers_but_not_values(spark, tmp_path):
    df = read_csv(
        spark,
        write_files(
            tmp_path, a='﻿id, name ,"no,te"\r\n1, x ,"say ""hi"""\r\n2,,""\r\n'
        ),
    )
    assert df.columns == ["id", "name", "no,te"]
    assert_same_rows(df, [("1", " x ", 'say "hi"'), ("2", None, "")])


def test_read_csv_resolves_columns_by_each_file_header(spark, tmp_path):
    df = read_csv(
        spark,
        write_files(
            tmp_path, a="x,y\n1,2\n", b=" y, x,z\n4,3,5\n", c="x , y\n6,7", empty=""
        ),
    )
    assert_same_rows(
        df.select("x", "y", "z"), [("1", "2", None), ("3", "4", "5"), ("6", "7", None)]
    )


@pytest.mark.parametrize("header", ["a,a", "a, a", "a,A"])
def test_read_csv_rejects_duplicate_column_names(spark, tmp_path, header):
    with pytest.raises(ValueError, match="collide"):
        read_csv(spark, write_files(tmp_path, a=f"{header}\n1,2\n"))


def test_missing_inputs_and_columns_raise(spark, tmp_path, sample_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns .'Longitude'."):
        read_poi_csv(spark, write_files(tmp_path, a="POIID,Latitude\nA,1\n"))
    with pytest.raises(ValueError, match="lacks the columns"):
        read_input(spark, f"{sample_dir}/pois.parquet", "requests")


def test_request_csv_keeps_extra_columns_and_fills_missing_with_null(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        a="_ID, Time,Latitude,Longitude, Sig.nal\n7,2025-03-03 01:02:03, 1.0,2,weak\n",
    )
    row = read_request_csv(spark, input_dir).first().asDict()
    assert {name: value for name, value in row.items() if value is not None} == {
        "request_id": 7,
        "ts": datetime(2025, 3, 3, 1, 2, 3),
        "latitude": " 1.0",
        "longitude": "2",
        "Sig.nal": "weak",
    }
    assert row["device_id"] is None


def test_request_csv_matches_table_schema(spark, awkward_dir, tmp_path):
    text = "Longitude,Device,Time,Latitude,_ID\n2,7,2025-03-03 10:00:00,1,5\n2,07,2025-03-03 10:00:00.000,1,4\n"
    deduped_df = deduplicate_requests(
        read_request_csv(spark, write_files(tmp_path, a=text))
    )
    assert deduped_df.dtypes == read_table(spark, awkward_dir, "requests").dtypes
    assert to_rows(deduped_df) == [
        (4, datetime(2025, 3, 3, 10), 7, None, None, None, "1", "2", None)
    ]


@pytest.mark.parametrize("row", ["1,2,3,4", "1,2", '1,"2\n",3'])
def test_wrong_field_count_raises_despite_column_pruning(spark, tmp_path, row):
    with pytest.raises(PySparkException, match="does not have the 3 cells"):
        read_csv(spark, write_files(tmp_path, a=f"x,y,z\n7,8,9\n{row}\n")).select(
            "x"
        ).collect()


def test_text_ids_option_preserves_raw_ids(spark, tmp_path):
    input_dir = write_files(
        tmp_path, a="_ID,Latitude,Longitude\na1,1,2\n007,1,2\n7,3,4\n,5,6\n"
    )
    deduped_df = deduplicate_requests(
        read_request_csv(spark, input_dir, CsvOptions(text_ids=True))
    )
    assert_same_rows(deduped_df.select("request_id"), [("007",), ("7",), (None,)])


def test_as_written_option_deduplicates_on_raw_timestamps(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        a="_ID,Time,Latitude,Longitude\n10,3/3/25,1,2\n9,3/3/25,1,2\n11,4/3/25,1,2\n",
    )
    deduped_df = deduplicate_requests(
        read_request_csv(spark, input_dir, CsvOptions(as_written=True))
    )
    assert_same_rows(
        deduped_df.select("request_id", "ts"), [(9, "3/3/25"), (11, "4/3/25")]
    )


def test_request_csv_rejects_invalid_id(spark, tmp_path):
    with pytest.raises(PySparkException, match="request id x7"):
        read_request_csv(
            spark, write_files(tmp_path, a="_ID,Latitude,Longitude\nx7,1,2\n")
        ).collect()


def test_request_csv_round_trip(spark, awkward_dir, tmp_path):
    newline_rows = [
        (i, None, None, None, None, f"a{eol}b", f"4.5{eol}", eol, eol)
        for i, eol in enumerate(["\n", "\r", "\r\n"])
    ]
    requests_df = read_table(spark, awkward_dir, "requests").union(
        make_table(spark, "requests", newline_rows)
    )
    write_csv(requests_df, str(tmp_path / "out"))
    assert_same_rows(
        read_request_csv(spark, str(tmp_path / "out"), CsvOptions(multi_line=True)),
        requests_df,
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    input_dir = write_files(
        tmp_path, long="".join(f"{i}\r\n" for i in range(1, 2001)), short="1\n2"
    )
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        lines = to_rows(read_lines(spark, input_dir))
    assert len(lines) == 2002
    assert all(line_no == int(text) for _, line_no, text in lines)


def test_parses_task_and_relation_files(spark, tmp_path):
    task_lists = read_task_lists(
        spark, write_files(tmp_path / "tasks", a="1, 2,,load all,2\n", b="2,3,")
    )
    assert_same_rows(
        count_mentions(task_lists),
        [("1", 1, 1), ("2", 3, 2), ("3", 1, 1), ("load all", 1, 1)],
    )

    input_dir = write_files(
        tmp_path / "relations", a="1->2\r\n\r\n2 -> load all\r\n", b="1->2\n3->4\noops"
    )
    tasks = get_distinct_task_ids(task_lists)
    assert_same_rows(
        build_edges(tasks, read_relation_lines(spark, input_dir)),
        [("1", "2", 2), ("2", "load all", 1)],
    )
    rejected_df = find_rejected_relations(
        tasks, read_relation_lines(spark, input_dir, numbered=True)
    )
    expected = [(1, "duplicate"), (2, "unknown_dst"), (3, "malformed")]
    assert_same_rows(rejected_df.select("line_id.line_no", "reason"), expected)


def test_union_fills_missing_columns_and_keeps_duplicates(spark):
    narrow_df = trim_headers(spark.createDataFrame([("a",), ("a",)], [" step_1\t"]))
    wide_df = spark.createDataFrame([("b", 2)], ["step_1", "step_2"])
    assert_same_rows(
        union_allow_missing([narrow_df, wide_df, narrow_df]),
        [("a", None)] * 4 + [("b", 2)],
    )
    with pytest.raises(ValueError):
        union_allow_missing([])


def test_batches_contain_each_row_exactly_once(spark):
    batches = [
        to_rows(batch_df)
        for batch_df in split_into_batches(spark.range(2**60, 2**60 + 30_000), "id")
    ]
    assert len(batches) == 3 and all(batches)
    assert sorted(row for batch in batches for row in batch) == [
        (2**60 + i,) for i in range(30_000)
    ]


def test_multi_file_table_is_streamed_in_place(spark, awkward_dir, tmp_path):
    read_table(spark, awkward_dir, "questions").repartition(6).write.parquet(
        str(tmp_path / "questions.parquet")
    )
    writer = (
        stream_table(spark, str(tmp_path), "questions")
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", str(tmp_path / "progress")).start()
    query.awaitTermination()
    assert [
        "questions.parquet" in batch.sources[0].description
        for batch in query.recentProgress
    ] == [True] * 3
