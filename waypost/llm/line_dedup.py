"""Line-level deduplication: remove later occurrences of repeated runs of lines, within and across documents."""

from functools import partial
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.documents import DOCUMENT_KEY_COLUMNS, document_key, join_decisions
from waypost.llm.suffix_array import find_earlier_repeats
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import lookup_join

MIN_CHARS = 20
_RUN_TYPE = pa.struct({"position": pa.int32(), "length": pa.int32()})
_EDIT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_removed_lines": pa.int64(),
        "removed_runs": pa.list_(_RUN_TYPE),
    }
)
_EDIT_DDL = "STRUCT<text: BINARY, n_removed_lines: BIGINT, removed_runs: ARRAY<STRUCT<position: INT, length: INT>>>"


def _assign_repeated_line_ids(documents: DataFrame) -> DataFrame:
    """Assign an id to each duplicated line. Unique lines are dropped because they cannot be part of a repeated run."""
    lines = documents.select(*document_key(), "text").select(
        *DOCUMENT_KEY_COLUMNS, F.posexplode(F.split("text", "\n"))
    )
    digest = F.unhex(F.substring(F.sha2("col", 256), 1, 40))
    lines = checkpoint(
        lines.select(
            *DOCUMENT_KEY_COLUMNS,
            F.col("pos").alias("position"),
            digest.alias("digest")
        )
    )
    duplicate_digests = lines.groupBy("digest").count().filter(F.col("count") > 1)
    line_ids = duplicate_digests.select(
        "digest", F.monotonically_increasing_id().alias("symbol")
    )
    return lookup_join(lines, line_ids, ["digest"]).drop("digest").distinct()


def _delete_runs(
    min_lines: int, min_chars: int, text: bytes | None, runs: list[dict] | None
) -> dict | None:
    if text is None:
        return None
    lines = text.split(b"\n")
    cumulative_chars = [
        0,
        *accumulate(len(line.strip().decode(errors="replace")) for line in lines),
    ]
    keep_mask = bytearray([True]) * len(lines)
    removed_runs = []
    for run in runs:
        start = run["position"]
        end = run["position"] + run["length"]
        if (
            run["length"] >= min_lines
            and cumulative_chars[end] - cumulative_chars[start] >= min_chars
        ):
            keep_mask[start:end] = bytes(run["length"])
            removed_runs.append(run)
    return {
        "text": b"\n".join(compress(lines, keep_mask)),
        "n_removed_lines": keep_mask.count(0),
        "removed_runs": removed_runs,
    }


def _with_edits(documents: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each ``row`` with its deduplicated ``text`` and removed runs. Only texts with repeats are sent to Python."""

    @F.arrow_udf(_EDIT_DDL)
    def delete_runs_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        edits = map(
            partial(_delete_runs, min_lines, min_chars),
            texts.to_pylist(),
            runs.to_pylist(),
        )
        return pa.array(edits, _EDIT_TYPE)

    repeats_by_document = find_earlier_repeats(
        _assign_repeated_line_ids(documents)
    ).groupBy(*DOCUMENT_KEY_COLUMNS)
    runs = repeats_by_document.agg(
        F.sort_array(F.collect_list(F.struct("position", "length"))).alias("runs")
    )
    text_to_edit = F.when(F.col("runs").isNotNull(), F.col("row.text").cast("binary"))
    edited = join_decisions(documents, runs, "left").select(
        "row", delete_runs_udf(text_to_edit, "runs").alias("edit")
    )
    return edited.select(
        "row",
        F.coalesce(F.col("edit.text").cast("string"), "row.text").alias("text"),
        F.zeroifnull("edit.n_removed_lines").alias("n_removed_lines"),
        F.coalesce("edit.removed_runs", F.array()).alias("removed_runs"),
    )


def dedup_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove repeated runs of lines and return ``doc_id, text, n_lines, n_removed_lines, removed_runs`` per row.

    Lines are split on LF and compared without normalization. A suffix array over the line ids finds the maximal
    runs that also start earlier, either in a document with a smaller id or earlier in the same document. Such a
    run is removed if it has at least ``min_lines`` lines and ``min_chars`` characters, excluding each line's
    leading and trailing whitespace. This removes multi-line boilerplate such as menus while keeping short or
    blank lines that repeat by chance. The first occurrence of a line is always kept. Positions in
    ``removed_runs`` are zero-based, and runs may overlap.

    A null text stays null and has zero lines; a text with all its lines removed becomes empty. Rows with the same
    id and text are treated as one document and get the same result. Null ids sort last, and different texts that
    share an id are ordered by hash.
    """
    n_lines = F.zeroifnull(
        F.octet_length("row.text")
        - F.octet_length(F.replace("row.text", F.lit("\n")))
        + 1
    )
    return _with_edits(documents, min_lines, min_chars).select(
        "row.doc_id",
        "text",
        n_lines.cast("long").alias("n_lines"),
        "n_removed_lines",
        "removed_runs",
    )


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all input rows and columns."""
    edited = _with_edits(documents, min_lines, min_chars)
    return edited.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
