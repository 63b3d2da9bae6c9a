"""Read plain text files into the layouts of the input tables. Large files are split across tasks."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import lookup_join


def to_literal_paths(file_ids: Iterable[str]) -> list[str]:
    """Convert ``_metadata.file_path`` values to reader paths by URL-decoding them and escaping glob characters."""
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_id)) for file_id in file_ids
    ]


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read LF-delimited lines, with the file path as ``file_id`` and the block offset that ``number_lines`` needs."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("raw_line"),
    )


def number_lines(scanned_lines: DataFrame) -> DataFrame:
    """Return ``file_id, line_no, raw_line`` from the output of ``scan_lines``, which must not have been shuffled.

    Each task numbers the lines in its own block, then the line counts of the file's earlier blocks are added.
    """
    block_key = ["file_id", "block_start"]
    rows = checkpoint(
        scanned_lines.withColumn("row_no", F.monotonically_increasing_id())
    )
    blocks = rows.groupBy(*block_key).agg(
        F.max("row_no").alias("last_row_no"), F.count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    offsets = blocks.select(
        *block_key, (last_line_no - F.col("last_row_no")).alias("shift")
    )
    line_no = (F.col("row_no") + F.col("shift")).alias("line_no")
    return lookup_join(rows, offsets, block_key).select("file_id", line_no, "raw_line")


def read_lines(
    spark: SparkSession, path: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read numbered lines from a file or directory. Files listed in ``skip.file_id`` are never opened."""
    lines = scan_lines(spark.read, path)
    if skip is not None:
        listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
            "_metadata.file_path"
        )
        # Collects no more paths to the driver than Spark's own directory listing already holds.
        files_to_read = (
            listing.toDF("file_id").join(skip, "file_id", "anti").toArrow()["file_id"]
        )
        lines = (
            scan_lines(spark.read, to_literal_paths(files_to_read.to_pylist()))
            if len(files_to_read)
            else lines.limit(0)
        )
    return number_lines(lines)


def read_task_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated task files as ``list_id`` (the path) and ``raw_text``, one row per token."""
    tokens = spark.read.text(path, lineSep=",", recursiveFileLookup=True)
    return tokens.select(
        F.col("_metadata.file_path").alias("list_id"), F.col("value").alias("raw_text")
    )


def read_relation_lines(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read ``src->dst`` lines ending in LF or CRLF. If ``numbered``, add a ``line_id`` of file and line number."""
    if not numbered:
        return scan_lines(spark.read, path).select("raw_line")
    return read_lines(spark, path).select(
        F.struct("file_id", "line_no").alias("line_id"), "raw_line"
    )
