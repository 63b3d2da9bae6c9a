"""End-to-end CLI tests using files on disk. All file contents are synthetic."""

import re
from pathlib import Path

import pytest

from tests.graphs import EXAMPLE_EDGES
from tests.support import assert_same_rows, make_table
from waypost.cli import main
from waypost.plans.listing import discover_queries
from waypost.sources.csv_files import read_csv

REQUESTS_CSV = """_ID, Time,Latitude,Longitude
2,2025-03-03 10:00:00,3,4
1,2025-03-03 10:00:00,3,4
3,2025-03-04 10:00:00,10,1
"""
POIS_CSV = "POIID, Latitude,Longitude\nA, 0, 0\nA2, 0, 0\nB,10, 0\n"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and reads its output, expanding ``@name`` to a path in ``tmp_path``."""
    files = {
        "requests.csv": REQUESTS_CSV,
        "lettered.csv": REQUESTS_CSV.replace("\n3,", "\nc,"),
        "pois.csv": POIS_CSV,
        "tasks.txt": ",".join(
            sorted({task for edge in EXAMPLE_EDGES for task in edge})
        ),
        "edges.txt": "".join(f"{src}->{dst}\r\n" for src, dst in EXAMPLE_EDGES)
        + "no arrow\n",
        "changes.csv": "change_id,changed_at,poi_id,change_type,latitude,longitude\n1,2025-03-03,A,delete,,\n",
        "inbox/new.csv": "_ID,Latitude,Longitude\n9,-6,0\n8,-5,0\n",
        "questions.csv": "question_id, start_id, goal_id\n5,94,56\n",
    }
    (tmp_path / "inbox").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())

    def run_command(command):
        main(
            [
                arg.replace("@", f"{tmp_path}/")
                for arg in f"{command} --output @result".split()
            ]
        )
        output_path = str(tmp_path / "result")
        return (
            read_csv(spark, output_path)
            if "--format csv" in command
            else spark.read.parquet(output_path)
        )

    return run_command


LOCATION_ARGS = "--requests @requests.csv --pois @pois.csv"
TEXT_ID_ARGS = "--requests @lettered.csv --text-ids --pois @pois.csv"
GRAPH_ARGS = "--task-lists @tasks.txt --relation-lines @edges.txt"
INGEST_ARGS = "--request-lines @requests.csv --store @store"


@pytest.mark.parametrize(
    "command, columns, expected",
    [
        (
            "cleanup --requests @requests.csv --format csv",
            "request_id",
            [("1",), ("3",)],
        ),
        (
            f"label {LOCATION_ARGS}",
            "request_id poi_id distance",
            [(1, "A", 5.0), (3, "B", 1.0)],
        ),
        (f"analyze {LOCATION_ARGS}", "poi_id radius", [("A", 5.0), ("B", 1.0)]),
        (
            f"analyze {LOCATION_ARGS} --trim",
            "poi_id threshold n_removed",
            [("A", 5.0, 0), ("B", 1.0, 0)],
        ),
        (f"score {LOCATION_ARGS}", "*", [("A", -2.4), ("B", 2.6)]),
        (f"score {LOCATION_ARGS} --monotonic", "*", [("A", -5.2), ("B", 5.2)]),
        (f"label {TEXT_ID_ARGS}", "request_id poi_id", [("1", "A"), ("c", "B")]),
        (f"score {TEXT_ID_ARGS}", "*", [("A", -2.4), ("B", 2.6)]),
        (
            f"label-files {INGEST_ARGS} --pois @pois.csv",
            "line_no request_id n_lines",
            [(3, "1", 2), (4, "3", 1)],
        ),
        (f"publish {LOCATION_ARGS} --table @table --day 2025-03-04", "n_rows", [(1,)]),
        (f"ingest {INGEST_ARGS}", "line_no request_id", [(2, 2), (3, 1), (4, 3)]),
        (
            f"score-from-files {INGEST_ARGS} --pois @pois.csv",
            "poi_id popularity",
            [("A", -2.4), ("B", 2.6)],
        ),
        (
            f"merge-files {INGEST_ARGS} --requests @requests.csv",
            "request_id found_in",
            [(1, "both"), (3, "both")],
        ),
        (
            "merge-changes --pois @pois.csv --poi-changes @changes.csv --store @store",
            "poi_id",
            [("A2",), ("B",)],
        ),
        (
            f"stream-alerts {LOCATION_ARGS} --inbox @inbox --store @store",
            "request_id poi_id",
            [(9, "A")],
        ),
        (
            f"validate {GRAPH_ARGS}",
            "line_no raw_line reason",
            [(26, "no arrow", "malformed")],
        ),
        (
            f"dependencies {GRAPH_ARGS} --questions @questions.csv",
            "*",
            [(5, "94,56", "94,56", 2)],
        ),
    ],
)
def test_jobs_run_standalone_from_text_files(run, command, columns, expected):
    assert_same_rows(run(command).select(*columns.split()), expected)


@pytest.mark.parametrize(
    "command, table, row, condition",
    [
        (
            "stream-cleanup",
            "requests",
            (1, *[None] * 5, "3", "4", None),
            "request_id = 1",
        ),
        (
            "stream-pois statistics --pois @pois.csv",
            "requests",
            (1, *[None] * 5, "3", "4", None),
            "radius = 5",
        ),
        (
            f"stream-answers {GRAPH_ARGS}",
            "questions",
            (1, "94", "56"),
            "task_path = '94,56'",
        ),
        (
            "stream-impact --task-lists @tasks.txt",
            "relation_lines",
            (1, "94->56"),
            "n_ancestors = 1",
        ),
    ],
)
def test_streaming_jobs_process_available_input_files(
    spark, run, tmp_path, command, table, row, condition
):
    make_table(spark, table, [row]).write.parquet(str(tmp_path / "arrivals"))
    assert (
        run(f"{command} --inbox @arrivals --store @store").filter(condition).count()
        == 1
    )


def test_dependencies_in_wide_format(run):
    wide_df = run(f"dependencies {GRAPH_ARGS} --ask 73 36 --wide")
    assert wide_df.count() == 108
    assert wide_df.columns[2:] == [f"step_{i}" for i in range(1, 11)]


def test_every_builtin_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(
        discover_queries()
    )


def test_builtin_query_prints_result(spark, awkward_dir, capsys):
    main(["query", "dedup_pois", "--data-dir", awkward_dir])
    assert "|P10 " in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("cleanup --requests @absent.csv", "does not exist"),
        ("cleanup --requests @pois.csv", "lacks the columns ['_ID']"),
        (f"dependencies {GRAPH_ARGS} --ask 73 36 --on-malformed fail", "'no arrow'"),
        (f"dependencies {GRAPH_ARGS} --ask 73 36 --max-rows 100", "108 rows"),
        ("export quarantine --store @store", "no committed table 'quarantine'"),
        ("query dedup_pois --data-dir @tables --max-rows 1", "does not take max_rows"),
    ],
)
def test_invalid_input_exits_with_error_message_and_no_output(
    run, capsys, tmp_path, command, complaint
):
    with pytest.raises(SystemExit, match="1"):
        run(command)
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "result").exists()
