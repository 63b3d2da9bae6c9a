from posixpath import dirname

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_packing import validate_and_group_sequences, expected_pieces
from tests.support import assert_same_rows, to_rows
from waypost.llm.packing import SequenceCapacity
from waypost.runtime.checkpoints import new_scratch_path, checkpoint, short_lived_pins
from waypost.runtime.folders import HadoopPath

PASSAGE = generate_text(100, 60)
LEAK = generate_text(101, 25)
CLEAN_ROWS = [(n, generate_text(n, 3000 if n == 1 else 120)) for n in range(30)] + [
    (30, f"{generate_text(30, 90)}\n{PASSAGE}")
]
# Synthetic low-quality, duplicate and contaminated rows, one category for each stage to remove.
LOW_QUALITY_ROWS = [
    (40 + n, generate_text(n, 120).upper().replace(" ", "### ")) for n in range(20)
]
REPEATING = (60, f"{PASSAGE}\n{generate_text(60, 90)}")
EXACT_COPY = (61, CLEAN_ROWS[0][1])
NEAR_COPY = (62, CLEAN_ROWS[1][1] + " ps")
CONTAMINATED_ROW = (63, f"{generate_text(63, 50)} {LEAK} {generate_text(64, 50)}")
ROWS = [
    *CLEAN_ROWS,
    *LOW_QUALITY_ROWS,
    REPEATING,
    EXACT_COPY,
    NEAR_COPY,
    CONTAMINATED_ROW,
]
EXPECTED_ROWS = [*CLEAN_ROWS, (60, generate_text(60, 90)), (61, "")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labelled_ids = [doc_id for doc_id, _ in CLEAN_ROWS[:24] + LOW_QUALITY_ROWS[:16]]
    tables = {
        "documents": {
            "doc_id": [doc_id for doc_id, _ in ROWS],
            "text": [text for _, text in ROWS],
        },
        "labels": {
            "doc_id": labelled_ids,
            "quality": [int(doc_id < 40) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [LEAK]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def run_cleaning_stages(spark, rows, data_dir):
    input_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = checkpoint(stage(spark, input_df, data_dir))
        assert output_df.dtypes == input_df.dtypes
        assert output_df.filter("NOT n_chars <=> length(text)").isEmpty()
        input_df = output_df
        yield to_rows(output_df.select("doc_id", "text"))


def test_each_stage_removes_targeted_content_and_preserves_schema(spark, folder):
    quality_filtered, trimmed, deduplicated, decontaminated = run_cleaning_stages(
        spark, ROWS, folder
    )
    assert_same_rows(
        quality_filtered, [row for row in ROWS if row not in LOW_QUALITY_ROWS]
    )
    assert_same_rows(trimmed, [*EXPECTED_ROWS, NEAR_COPY, CONTAMINATED_ROW])
    assert_same_rows(deduplicated, [*EXPECTED_ROWS, CONTAMINATED_ROW])
    assert_same_rows(decontaminated, EXPECTED_ROWS)


def test_run_packs_cleaned_documents_and_deletes_intermediate_checkpoints(
    spark, folder
):
    with short_lived_pins(spark):
        pieces = corpus_pipeline.run(spark, folder).collect()
        scratch_dir = HadoopPath(spark, dirname(new_scratch_path(spark, "probe")))
        assert (
            len(scratch_dir.names()) == 2
        ), "only the last stage's input and its pieces are still stored"
    assert pq.read_table(f"{folder}/documents.parquet").num_rows == len(ROWS)
    validate_and_group_sequences(pieces, SequenceCapacity())
    assert_same_rows(
        [(*piece[:4], piece.token_ids) for piece in pieces],
        expected_pieces(EXPECTED_ROWS, 2048),
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_edge_case_rows_and_empty_tables(spark, folder, stage):
    edge_case_df = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    assert {9006, 9008, None} <= {
        row.doc_id for row in stage(spark, edge_case_df, folder).collect()
    }
    assert stage(spark, edge_case_df.limit(0), folder).collect() == []
