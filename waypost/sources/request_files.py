"""Parse and validate request CSV files with varying column layouts, line by line.

The input has one row per line (``file_id, line_no, raw_line``), where line 1 is the file's header. It
can come from a table or from ``text_files.read_lines``. Lines are never grouped by file, so one large
file parallelises as well as many small ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.csv_fields import (
    is_well_formed,
    extract_leading_fields,
    unquoted,
    strip_line_ending,
)
from waypost.functions.geo import has_coordinates, parse_position
from waypost.functions.text import is_blank, parse_identifier, parse_time, trim_padding
from waypost.runtime.skew import lookup_join

# Maps each request column to its CSV header name.
REQUEST_HEADERS = {
    "request_id": "_ID",
    "ts": "Time",
    "device_id": "Device",
    "country": "Country",
    "province": "Province",
    "city": "City",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "user_agent": "Agent",
}
REQUIRED_COLUMNS = ("request_id", "latitude", "longitude")
REJECTION_REASONS = ("bad_header", "malformed", "bad_id")
LINE_KEY = ("file_id", "line_no")


def _with_fields(lines: DataFrame) -> DataFrame:
    parsed = lines.withColumn("content", strip_line_ending(F.col("raw_line")))
    parsed = parsed.withColumn("fields", extract_leading_fields(F.col("content")))
    return parsed.withColumn(
        "is_well_formed", is_well_formed(F.col("content"), F.col("fields"))
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_ok``, the field count and each column's index for every file with a header line."""
    names = F.transform("fields", lambda field: trim_padding(unquoted(field)))
    headers = _with_fields(lines.filter(F.col("line_no") == 1)).withColumn(
        "names", names
    )
    missing = F.array_except(
        F.lit([REQUEST_HEADERS[column] for column in REQUIRED_COLUMNS]), "names"
    )
    is_valid = (
        F.col("is_well_formed")
        & (F.array_distinct("names") == F.col("names"))
        & (F.size(missing) == 0)
    )
    indices = (
        (F.array_position("names", name) - 1).cast("int").alias(column)
        for column, name in REQUEST_HEADERS.items()
    )
    return headers.select(
        "file_id",
        is_valid.alias("header_ok"),
        F.size("names").alias("n_fields"),
        F.struct(*indices).alias("places"),
    )


def with_typed_cells(requests: DataFrame, text_ids: bool = False) -> DataFrame:
    """Parse string ``ts``, ``device_id`` and (unless ``text_ids``) ``request_id``. Invalid values become null."""
    parsers = {"ts": parse_time, "device_id": parse_identifier} | (
        {} if text_ids else {"request_id": parse_identifier}
    )
    string_columns = [
        name for name, dtype in requests.dtypes if name in parsers and dtype == "string"
    ]
    return requests.withColumns({name: parsers[name](name) for name in string_columns})


def validate_lines(lines: DataFrame, text_ids: bool = False) -> DataFrame:
    """Return every line with ``header_ok``, the request columns and a validation status in ``verdict``.

    The status is the first match among: header, blank, bad_header, malformed, bad_id, accepted. With
    ``text_ids``, ids are left unparsed (null if empty) and no line is rejected as bad_id.
    """
    request_columns = {
        column: unquoted(F.get("fields", F.col("places")[column]))
        for column in REQUEST_HEADERS
    }
    status = (
        F.when(F.col("line_no") == 1, "header")
        .when(is_blank("raw_line"), "blank")
        .when(~F.col("header_ok"), "bad_header")
        .when(
            ~F.col("is_well_formed") | (F.size("fields") != F.col("n_fields")),
            "malformed",
        )
        .when(F.col("request_id").isNull() & F.lit(not text_ids), "bad_id")
        .otherwise("accepted")
    )
    return (
        lookup_join(_with_fields(lines), _parse_headers(lines), ["file_id"], "left")
        .fillna(False, ["header_ok"])
        .withColumns(request_columns)
        .withColumns(
            {column: F.nullif(column, F.lit("")) for column in request_columns}
        )
        .transform(with_typed_cells, text_ids)
        .select(
            *LINE_KEY,
            "raw_line",
            "header_ok",
            status.alias("verdict"),
            *request_columns,
        )
    )


def accepted_requests(validated: DataFrame) -> DataFrame:
    """Return the requests from accepted lines, each with its file id and line number."""
    return validated.filter(F.col("verdict") == "accepted").select(
        *LINE_KEY, *REQUEST_HEADERS
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection ``reason``."""
    return validated.filter(F.col("verdict").isin(*REJECTION_REASONS)).select(
        *LINE_KEY, "raw_line", F.col("verdict").alias("reason")
    )


def audit_files(validated: DataFrame) -> DataFrame:
    """Count each file's data lines by status, and its accepted lines that lack a timestamp or coordinates."""
    status = F.col("verdict")
    return (
        validated.withColumns(parse_position())
        .groupBy("file_id", "header_ok")
        .agg(
            F.count_if(status != "header").alias("n_lines"),
            *(
                F.count_if(status == value).alias(f"n_{value}")
                for value in ("blank", *REJECTION_REASONS, "accepted")
            ),
            F.count_if((status == "accepted") & F.col("ts").isNull()).alias(
                "n_without_time"
            ),
            F.count_if((status == "accepted") & ~has_coordinates()).alias(
                "n_unlocated"
            ),
        )
    )
