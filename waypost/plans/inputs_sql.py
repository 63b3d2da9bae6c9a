"""Shared DuckDB SQL fragments for the reference queries, written for clarity and correctness rather than scale."""


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing spaces, tabs and line breaks from ``expr``."""
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"


def parse_coordinate_sql(column: str) -> str:
    """Return SQL that parses ``column`` as a double, or yields null if it is not a valid coordinate."""
    number = f"TRY_CAST({trim_sql(column)} AS DOUBLE)"
    is_decimal = f"regexp_full_match({trim_sql(column)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND abs({number}) < 1000 THEN {number} END"


def parse_positions_sql(table: str) -> str:
    """Return a subquery over ``table`` with latitude and longitude parsed as doubles."""
    coordinates = f"{parse_coordinate_sql('latitude')} AS latitude, {parse_coordinate_sql('longitude')} AS longitude"
    return f"(SELECT * REPLACE ({coordinates}) FROM {table})"


def valid_positions_sql(table: str) -> str:
    """Return a subquery that parses the coordinates in ``table`` and keeps rows where both are non-null."""
    return f"(SELECT * FROM {parse_positions_sql(table)} WHERE {HAS_COORDINATES})"


def distance(a: str, b: str) -> str:
    """Return SQL for the planar distance between the rows aliased ``a`` and ``b``."""
    lat_diff = f"({a}.latitude - {b}.latitude)"
    lon_diff = f"({a}.longitude - {b}.longitude)"
    return f"sqrt({lat_diff} * {lat_diff} + {lon_diff} * {lon_diff})"


def normal_cdf_sql(z: str) -> str:
    """Return SQL for the standard normal CDF at ``z``.

    Integrates the PDF with Simpson's rule over 2000 intervals, independently of the series expansion used in Spark.
    """
    step = f"least(greatest({z}, -8), 8) / 2000"
    term = f"CASE WHEN i IN (0, 2000) THEN 1 ELSE 2 + 2 * (i % 2) END * exp(-pow(i * {step}, 2) / 2)"
    integral = f"list_sum(list_transform(range(2001), lambda i: {term})) * {step} / 3 / sqrt(2 * pi())"
    return f"CASE WHEN {z} IS NOT NULL THEN 0.5 + {integral} END"


CONTENT_COLUMNS = (
    "ts, device_id, country, province, city, latitude, longitude, user_agent"
)
HAS_COORDINATES = "(latitude IS NOT NULL AND longitude IS NOT NULL)"
IS_ON_GLOBE = "coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)"
STATISTIC_AGGREGATES = """
    count(distance) AS n_requests,
    max(distance) AS radius,
    CASE WHEN min(distance) = max(distance) THEN max(distance) ELSE avg(distance) END AS avg_distance,
    CASE WHEN min(distance) = max(distance) AND count(distance) > 1 THEN 0 ELSE stddev_samp(distance) END
        AS stddev_distance,
    count(distance) / nullif(pi() * max(distance) * max(distance), 0) AS density"""


def build_location_ctes(
    requests: str = "requests", pois: str = "pois", period: str = "true"
) -> str:
    """Build the ``WITH`` clause from raw requests to scores. Outlier removal and scoring run per ``period``."""
    return f"""
WITH RECURSIVE
clean AS (SELECT min(request_id) AS request_id, {CONTENT_COLUMNS} FROM {requests} GROUP BY ALL),
points AS {parse_positions_sql("clean")},
distinct_pois AS (SELECT min(poi_id) AS poi_id, latitude, longitude, count(*) AS n_copies FROM {pois} GROUP BY ALL),
sites AS {valid_positions_sql("distinct_pois")},
positions AS (SELECT DISTINCT latitude, longitude FROM points WHERE {HAS_COORDINATES}),
pairs AS NOT MATERIALIZED (SELECT p.*, s.poi_id, {distance("p", "s")} AS distance FROM positions p, sites s),
minima AS (SELECT latitude, longitude, min(distance) AS distance FROM pairs GROUP BY ALL),
winners AS (SELECT m.*, s.poi_id FROM minima m JOIN sites s ON {distance("m", "s")} = m.distance),
labelled AS (SELECT points.*, poi_id, distance FROM points LEFT JOIN winners USING (latitude, longitude)),
labels AS (SELECT *, {period} AS period FROM labelled WHERE poi_id IS NOT NULL),
thresholds AS (
    SELECT *, avg_distance + 3 * coalesce(stddev_distance, 0) AS threshold
    FROM (SELECT poi_id, period, {STATISTIC_AGGREGATES} FROM labels GROUP BY poi_id, period)
),
judged AS (
    SELECT labels.*, threshold, n_requests AS n_before, (distance - avg_distance) / stddev_distance AS sigmas
    FROM labels JOIN thresholds USING (poi_id, period)
),
trimmed AS (
    SELECT poi_id, period, threshold, n_before - count(*) AS n_removed, {STATISTIC_AGGREGATES}
    FROM judged WHERE distance <= threshold GROUP BY poi_id, period, threshold, n_before
),
moments AS (
    SELECT period, avg(density) AS mean_density,
        CASE WHEN count(DISTINCT density) > 1 THEN stddev_samp(density) END AS stddev_density
    FROM trimmed GROUP BY period
),
z_scores AS (SELECT *, (density - mean_density) / stddev_density AS z_score FROM trimmed JOIN moments USING (period)),
probabilities AS (SELECT *, {normal_cdf_sql("z_score")} AS probability FROM z_scores),
scores AS (
    SELECT *, round(20 * (probability - 0.5), 2) + 0.0 AS popularity,
        round(CASE WHEN z_score < 0 THEN -10 * probability ELSE 10 * (probability - 0.5) END, 2) + 0.0
            AS signed_popularity
    FROM probabilities
)"""


LOCATION_CTES = build_location_ctes()

GRAPH_CTES = f"""
WITH RECURSIVE
mentions AS (
    SELECT list_id, {trim_sql("token")} AS task_id
    FROM (SELECT list_id, unnest(string_split(raw_text, ',')) AS token FROM task_lists) WHERE task_id <> ''
),
tasks AS (SELECT DISTINCT task_id FROM mentions),
relations AS (
    SELECT line_id, raw_line, {trim_sql("sides[1]")} AS src, {trim_sql("sides[2]")} AS dst,
        len(sides) = 2 AND src <> '' AND dst <> '' AS is_edge
    FROM (SELECT *, string_split(raw_line, '->') AS sides FROM relation_lines WHERE {trim_sql("raw_line")} <> '')
),
edges AS (
    SELECT src, dst, count(*) AS n_lines FROM relations
    WHERE is_edge AND src IN (FROM tasks) AND dst IN (FROM tasks) GROUP BY ALL
),
closure(task_id, ancestor_id) AS (
    SELECT dst, src FROM edges UNION SELECT task_id, src FROM closure JOIN edges ON dst = ancestor_id
),
sizes AS (SELECT task_id, count(*) AS n_ancestors FROM closure GROUP BY ALL),
walks(task_id, ancestor_id, hops, most_hops) AS (
    SELECT task_id, task_id, 0, coalesce(n_ancestors, 0) FROM tasks LEFT JOIN sizes USING (task_id)
    UNION SELECT task_id, src, hops + 1, most_hops FROM walks JOIN edges ON dst = ancestor_id WHERE hops < most_hops
),
lineage AS (SELECT task_id, ancestor_id, min(hops) AS hops FROM walks GROUP BY ALL),
asked AS (
    SELECT * FROM (
        SELECT question_id, {trim_sql("start_id")} AS start_id, {trim_sql("goal_id")} AS goal_id FROM questions
    ) WHERE start_id IN (FROM tasks) AND goal_id IN (FROM tasks)
)"""
