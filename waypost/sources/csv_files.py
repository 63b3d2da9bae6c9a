"""Read and write trusted CSV files with headers. For feeds with malformed lines, see ``request_files``."""

import csv
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from waypost.functions.text import column_named, is_blank, parse_identifier
from waypost.operators.reshape import (
    add_missing_columns,
    trim_column_names,
    union_allow_missing,
)
from waypost.sources.request_files import (
    REQUEST_HEADERS,
    REQUIRED_COLUMNS,
    with_typed_cells,
)
from waypost.sources.tables import SCHEMAS
from waypost.sources.text_files import to_literal_paths

# Maps each POI column to its CSV header name.
POI_HEADERS = {"poi_id": "POIID", "latitude": "Latitude", "longitude": "Longitude"}

# Files are not splittable in multi-line mode, so cap the size of each output file.
ROWS_PER_FILE = 200_000

_CORRUPT_RECORD_COLUMN = "_row_of_another_width"
# Quotes are escaped by doubling. An empty field is null, while a quoted empty field is the empty string.
_CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\0",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV files.

    ``multi_line`` allows line breaks in quoted fields, but each file must then be read by a single task.
    ``text_ids`` keeps request ids as raw strings; otherwise they must be integers. ``as_written`` does the same
    for timestamps and device ids, so that deduplication can distinguish requests by timestamps in any format.
    """

    multi_line: bool = False
    text_ids: bool = False
    as_written: bool = False


def read_csv(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read a CSV file or directory as string columns, trimming header names but leaving values unchanged.

    Spark would apply the first file's header to all files, so files are grouped by header and unioned by name.
    Raises if no file is found, a header has duplicate names, or a row's field count differs from its header's.
    """
    files_by_header = _group_files_by_header(spark, path)
    if not files_by_header:
        raise FileNotFoundError(f"there is no CSV file with a header in {path}")
    return union_allow_missing(
        [
            _read_files_with_header(spark, header, files, options)
            for header, files in sorted(files_by_header.items())
        ]
    )


def _read_files_with_header(
    spark: SparkSession,
    column_names: Sequence[str],
    files: list[str],
    options: CsvOptions,
) -> DataFrame:
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*column_names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    df = spark.read.csv(
        to_literal_paths(files),
        schema,
        multiLine=options.multi_line,
        **_CSV_READ_OPTIONS,
    )
    # Spark checks the field count only if it parses every column, so reference them all to prevent column pruning.
    error_message = F.format_string(
        f"the row %s does not have the {len(column_names)} cells of its header; cells with line breaks need multi-line mode",
        F.to_json(F.array(*map(column_named, column_names))),
    )
    return df.filter(
        F.when(F.col(_CORRUPT_RECORD_COLUMN).isNull(), True).otherwise(
            F.raise_error(error_message)
        )
    ).drop(_CORRUPT_RECORD_COLUMN)


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group file paths by header. Collects one row per file, comparable in size to Spark's own file listing."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        F.col("_metadata.file_block_start") == 0
    )
    lines_df = lines_df.filter(~is_blank("value")).select(
        "_metadata.file_path", "value", F.monotonically_increasing_id()
    )
    headers_df = (
        lines_df.toDF("file", "line", "row_no")
        .groupBy("file")
        .agg(F.min_by("line", "row_no"))
    )
    files_by_header = defaultdict(list)
    for file, header in headers_df.collect():
        files_by_header[tuple(trim_column_names(next(csv.reader([header]))))].append(
            file
        )
    return files_by_header


def _map_headers_to_columns(
    df: DataFrame,
    headers: Mapping[str, str],
    required_columns: Iterable[str],
    path: str,
) -> DataFrame:
    header_to_column = {header: column for column, header in headers.items()}
    renamed_df = df.toDF(
        *trim_column_names(header_to_column.get(name, name) for name in df.columns)
    )
    if missing := [
        headers[column]
        for column in required_columns
        if column not in renamed_df.columns
    ]:
        raise ValueError(f"{path} lacks the columns {missing}; it has {df.columns}")
    return renamed_df


def read_request_csv(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read requests with the column order and types of the request schema, filling missing columns with null.

    Extra columns are appended as strings. Unless ``options`` keep the raw values, an unparseable timestamp or
    device id becomes null, and a non-integer request id raises an error.
    """
    raw_df = _map_headers_to_columns(
        read_csv(spark, path, options), REQUEST_HEADERS, REQUIRED_COLUMNS, path
    )
    if not options.text_ids:
        error_message = F.format_string(
            "request id %s in %s is no whole number; use text ids",
            "request_id",
            F.lit(path),
        )
        raw_df = raw_df.withColumn(
            "request_id",
            F.coalesce(parse_identifier("request_id"), F.raise_error(error_message)),
        )
    schema = StructType.fromDDL(SCHEMAS["requests"])
    requests_df = add_missing_columns(
        raw_df if options.as_written else with_typed_cells(raw_df, options.text_ids),
        schema,
    )
    return requests_df.select(
        *map(column_named, dict.fromkeys([*schema.names, *requests_df.columns]))
    )


def read_poi_csv(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read POIs, mapping CSV headers to the POI table's column names. Extra columns are kept."""
    return _map_headers_to_columns(
        read_csv(spark, path, options), POI_HEADERS, POI_HEADERS, path
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files. Whitespace padding always round-trips; line breaks do in multi-line mode."""
    writer = df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
