"""DuckDB reference SQL for the queries in ``files``."""

from waypost.plans.inputs_sql import (
    CONTENT_COLUMNS,
    HAS_COORDINATES,
    LOCATION_CTES,
    build_location_ctes,
    parse_positions_sql,
    trim_sql,
)

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^,"]*)"""
_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _cast_field_sql(name: str, pattern: str, sql_type: str) -> str:
    trimmed = trim_sql(_field_sql(name))
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS {sql_type}) END"


_VALIDATED_LINES = f"""(
WITH
split AS (
    SELECT *, CASE WHEN regexp_full_match(content || ',', '({_CSV_FIELD_PATTERN},)+') THEN list_transform(
        regexp_extract_all(content || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) END AS fields
    FROM (SELECT *, regexp_replace(raw_line, chr(13) || '$', '') AS content FROM request_lines)
),
headers AS (
    SELECT file_id, list_transform(fields, lambda f: {trim_sql("f")}) AS names FROM split WHERE line_no = 1
)
SELECT file_id, line_no, {_cast_field_sql("_ID", "[0-9]{1,18}", "BIGINT")} AS request_id,
    CASE WHEN {trim_sql(_field_sql("Time"))} NOT LIKE '0000%' THEN {_cast_field_sql("Time", _TIMESTAMP_PATTERN, "TIMESTAMP")} END AS ts,
    {_cast_field_sql("Device", "[0-9]{1,18}", "BIGINT")} AS device_id,
    {_field_sql("Country")} AS country, {_field_sql("Province")} AS province, {_field_sql("City")} AS city,
    {_field_sql("Latitude")} AS latitude, {_field_sql("Longitude")} AS longitude, {_field_sql("Agent")} AS user_agent,
    {_field_sql("_ID")} AS written_id,
    coalesce(list_unique(names) = len(names) AND list_has_all(names, ['_ID', 'Latitude', 'Longitude']), false)
        AS header_ok,
    CASE WHEN line_no = 1 THEN 'header'
        WHEN coalesce({trim_sql("raw_line")}, '') = '' THEN 'blank'
        WHEN NOT header_ok THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
        WHEN request_id IS NULL THEN 'bad_id'
        ELSE 'accepted' END AS verdict
FROM split LEFT JOIN headers USING (file_id)
)"""

INGEST_REQUEST_FILES = f"""
SELECT * EXCLUDE (written_id, header_ok, verdict) FROM {_VALIDATED_LINES} WHERE verdict = 'accepted'
"""

_RANKED_LINES = f"""(
SELECT * REPLACE (row_number() OVER (ORDER BY written_id NULLS LAST, file_id, line_no) AS request_id),
    count(*) OVER (PARTITION BY {CONTENT_COLUMNS}) AS n_lines
FROM {_VALIDATED_LINES} WHERE verdict IN ('accepted', 'bad_id')
)"""

LABEL_REQUEST_FILES = f"""{build_location_ctes(requests=_RANKED_LINES)}
SELECT file_id, line_no, written_id AS request_id, n_lines, poi_id, distance
FROM labelled JOIN {_RANKED_LINES} USING (request_id)"""

AUDIT_REQUEST_FILES = f"""
SELECT file_id, header_ok, count(*) FILTER (line_no <> 1) AS n_lines, count(*) FILTER (verdict = 'blank') AS n_blank,
    count(*) FILTER (verdict = 'bad_header') AS n_bad_header, count(*) FILTER (verdict = 'malformed') AS n_malformed,
    count(*) FILTER (verdict = 'bad_id') AS n_bad_id, count(*) FILTER (verdict = 'accepted') AS n_accepted,
    count(*) FILTER (verdict = 'accepted' AND ts IS NULL) AS n_without_time,
    count(*) FILTER (verdict = 'accepted' AND NOT {HAS_COORDINATES}) AS n_unlocated
FROM {parse_positions_sql(_VALIDATED_LINES)} GROUP BY ALL"""

POPULARITY_FROM_FILES = f"""{build_location_ctes(requests=f"({INGEST_REQUEST_FILES})")}
SELECT poi_id, n_requests, radius, density, signed_popularity AS popularity FROM scores"""

MERGE_REQUEST_FILES = f"""
SELECT min(request_id) AS request_id, {CONTENT_COLUMNS}, if(min(source) = max(source), min(source), 'both') AS found_in
FROM (
    SELECT *, 'log' AS source FROM requests
    UNION ALL SELECT request_id, {CONTENT_COLUMNS}, 'files' FROM ({INGEST_REQUEST_FILES})
) GROUP BY {CONTENT_COLUMNS}"""

PUBLISH_LABELLED_REQUESTS = f"""{LOCATION_CTES}
SELECT ts::DATE AS request_date, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
    count(*) - count(poi_id) AS n_unlabelled, count(DISTINCT poi_id) AS n_pois
FROM labelled GROUP BY ALL"""
