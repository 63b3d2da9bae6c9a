"""DuckDB SQL equivalents of the queries in ``streams`` whose final output is independent of arrival order."""

from waypost.plans.inputs_sql import (
    GRAPH_CTES,
    LOCATION_CTES,
    STATISTIC_AGGREGATES,
    parse_positions_sql,
)

STREAM_LABEL_REQUESTS = f"""{LOCATION_CTES}
SELECT DISTINCT request_id, ts, poi_id, distance
FROM {parse_positions_sql("requests")} LEFT JOIN winners USING (latitude, longitude)"""

STREAM_POI_DENSITY = (
    f"{LOCATION_CTES} SELECT poi_id, {STATISTIC_AGGREGATES} FROM labels GROUP BY poi_id"
)

STREAM_POI_HOURLY_TRAFFIC = f"""{LOCATION_CTES}
SELECT poi_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_requests, avg(distance) AS avg_distance,
    max(distance) AS radius
FROM labels WHERE ts IS NOT NULL GROUP BY ALL"""

STREAM_POI_POPULARITY = (
    f"{LOCATION_CTES} SELECT poi_id, n_requests, density, popularity FROM scores"
)

STREAM_POI_VISITS = f"""{LOCATION_CTES},
marked AS (
    SELECT device_id, poi_id, ts,
        ts > lag(ts) OVER (PARTITION BY device_id, poi_id ORDER BY ts) + INTERVAL 30 MINUTE AS is_new
    FROM labels WHERE device_id IS NOT NULL AND ts IS NOT NULL AND distance <= 0.05
)
SELECT device_id, poi_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_requests
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY device_id, poi_id ORDER BY ts) AS visit_no FROM marked)
GROUP BY device_id, poi_id, visit_no"""

STREAM_TASK_IMPACT = f"""{GRAPH_CTES}
SELECT task_id, count(*) - 1 AS n_ancestors, n_descendants
FROM lineage JOIN (SELECT ancestor_id AS task_id, count(*) - 1 AS n_descendants FROM lineage GROUP BY 1) USING (task_id)
GROUP BY task_id, n_descendants"""
