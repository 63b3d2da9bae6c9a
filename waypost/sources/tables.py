"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

_REQUESTS_SCHEMA = (
    "request_id BIGINT, ts TIMESTAMP_NTZ, device_id BIGINT, country STRING, province STRING, city STRING, "
    "latitude STRING, longitude STRING, user_agent STRING"
)
_POIS_SCHEMA = "poi_id STRING, latitude STRING, longitude STRING"

SCHEMAS = {
    "requests": _REQUESTS_SCHEMA,
    "partner_requests": _REQUESTS_SCHEMA,
    "device_reviews": "review_id BIGINT, device_id BIGINT, verdict STRING",
    "request_lines": "file_id BIGINT, line_no BIGINT, raw_line STRING",
    "pois": _POIS_SCHEMA,
    "poi_catalog": _POIS_SCHEMA,
    "poi_changes": (
        "change_id BIGINT, changed_at TIMESTAMP_NTZ, poi_id STRING, change_type STRING, "
        "latitude STRING, longitude STRING"
    ),
    "task_lists": "list_id BIGINT, raw_text STRING",
    "relation_lines": "line_id BIGINT, raw_line STRING",
    "questions": "question_id BIGINT, start_id STRING, goal_id STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
