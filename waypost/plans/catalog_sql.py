"""DuckDB reference SQL for the exact (non-approximate) queries in ``catalog``."""

from waypost.plans.inputs_sql import (
    HAS_COORDINATES,
    distance,
    valid_positions_sql,
    build_location_ctes,
    trim_sql,
)

_CATALOG_CTES = f"""{build_location_ctes(pois="poi_catalog")},
three AS (
    SELECT request_id, min(struct_pack(distance, poi_id), 3) AS nearest
    FROM points JOIN pairs USING (latitude, longitude) GROUP BY request_id
),
entries AS (
    SELECT poi_id, latitude, longitude, NULL::BIGINT AS change_id, '-infinity'::TIMESTAMP AS changed_at, true AS is_open
    FROM poi_catalog
    UNION
    SELECT poi_id, latitude, longitude, change_id, changed_at, change_type = 'upsert' FROM poi_changes
    WHERE poi_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
),
versions AS (
    SELECT *, lead(changed_at, 1, 'infinity') OVER (PARTITION BY poi_id ORDER BY changed_at, change_id) AS valid_to
    FROM entries QUALIFY is_open
),
final_catalog AS (FROM versions WHERE valid_to = 'infinity')"""


def _nearest_poi_sql(catalog_table: str) -> str:
    return f"""(
    SELECT p.*, min(struct_pack(distance := {distance("p", "s")}, poi_id)) AS best
    FROM positions p, {valid_positions_sql(catalog_table)} s GROUP BY ALL
)"""


DEDUP_CATALOG_POIS = f"{_CATALOG_CTES} SELECT * FROM distinct_pois"

NEAR_DUPLICATE_POIS = f"""
WITH RECURSIVE
sites AS {valid_positions_sql("poi_catalog")},
links AS (SELECT a.poi_id AS here, b.poi_id AS there FROM sites a, sites b WHERE {distance("a", "b")} <= 0.0001),
connected(poi_id, other) AS (
    SELECT poi_id, poi_id FROM poi_catalog UNION SELECT poi_id, there FROM connected JOIN links ON here = other
)
SELECT poi_id, min(other) AS cluster_poi_id, count(*) AS cluster_size FROM connected GROUP BY poi_id"""

LABEL_NEAREST_CATALOG_POI = (
    f"{_CATALOG_CTES} SELECT request_id, poi_id, distance FROM labelled"
)

THREE_NEAREST_POIS = f"""{_CATALOG_CTES}
SELECT request_id, poi_rank, nearest[poi_rank].poi_id AS poi_id, nearest[poi_rank].distance AS distance
FROM three, (VALUES (1), (2), (3)) ranks(poi_rank) WHERE poi_rank <= len(nearest)"""

CATALOG_POI_POPULARITY = f"{_CATALOG_CTES} SELECT poi_id, n_requests, radius, density, z_score, popularity FROM scores"

REQUESTS_WITHIN_RADIUS = f"""{_CATALOG_CTES}
SELECT poi_id, count(request_id) AS n_requests, count(DISTINCT device_id) AS n_devices, avg(distance) AS avg_distance
FROM sites LEFT JOIN (FROM points JOIN pairs USING (latitude, longitude) WHERE distance <= 0.002) USING (poi_id)
GROUP BY poi_id"""

POI_CIRCLE_OVERLAPS = f"""{_CATALOG_CTES},
circles AS (SELECT poi_id, latitude, longitude, radius FROM sites JOIN trimmed USING (poi_id))
SELECT a.poi_id AS poi_a, b.poi_id AS poi_b, a.radius AS radius_a, b.radius AS radius_b,
    {distance("a", "b")} AS distance
FROM circles a, circles b WHERE a.poi_id < b.poi_id AND distance < a.radius + b.radius"""

POI_CLOSURE_IMPACT = f"""{_CATALOG_CTES}
SELECT poi_id, fallback_poi_id, count(*) AS n_requests,
    count(*) / sum(count(*)) OVER (PARTITION BY poi_id) AS request_share, avg(extra) AS avg_extra_distance
FROM (
    SELECT nearest[1].poi_id AS poi_id, nearest[2].poi_id AS fallback_poi_id,
        nearest[2].distance - nearest[1].distance AS extra
    FROM three
) GROUP BY poi_id, fallback_poi_id"""

TOP_POIS_PER_CITY = f"""{_CATALOG_CTES},
counts AS (
    SELECT country, nfc_normalize(lower({trim_sql("city")})) AS city_key, poi_id,
        count(*) AS n_requests
    FROM labels WHERE city_key <> '' GROUP BY ALL
)
SELECT country, city_key, (row_number() OVER (place ORDER BY n_requests DESC, poi_id))::INT AS poi_rank, poi_id,
    n_requests, n_requests / sum(n_requests) OVER place AS request_share
FROM counts WINDOW place AS (PARTITION BY country, city_key) QUALIFY poi_rank <= 3"""

MERGE_POI_CHANGES = f"{_CATALOG_CTES} SELECT poi_id, latitude, longitude, change_id AS last_change_id FROM final_catalog"

RELABEL_AFTER_POI_CHANGES = f"""{_CATALOG_CTES}
SELECT request_id, o.best.poi_id AS old_poi_id, o.best.distance AS old_distance,
    n.best.poi_id AS new_poi_id, n.best.distance AS new_distance
FROM points LEFT JOIN {_nearest_poi_sql("poi_catalog")} o USING (latitude, longitude)
    LEFT JOIN {_nearest_poi_sql("final_catalog")} n USING (latitude, longitude)
WHERE o.best IS DISTINCT FROM n.best"""

LABEL_AS_OF_REQUEST_TIME = f"""{_CATALOG_CTES},
found AS (
    SELECT request_id, min(struct_pack(distance := {distance("p", "v")}, poi_id)) AS best
    FROM (FROM points WHERE {HAS_COORDINATES}) p, {valid_positions_sql("versions")} v
    WHERE CASE WHEN changed_at <= ts THEN ts < valid_to END GROUP BY request_id
)
SELECT request_id, best.poi_id AS poi_id, best.distance AS distance FROM points LEFT JOIN found USING (request_id)"""

POI_SHARED_AUDIENCE = f"""{_CATALOG_CTES},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY poi_id) AS size
    FROM (SELECT DISTINCT poi_id, device_id FROM labels WHERE device_id IS NOT NULL)
),
shared AS (
    SELECT a.poi_id, b.poi_id AS other_poi_id, count(*) AS n_shared,
        n_shared / (a.size + b.size - n_shared) AS similarity
    FROM audiences a JOIN audiences b USING (device_id) WHERE a.poi_id <> b.poi_id
    GROUP BY a.poi_id, b.poi_id, a.size, b.size
)
SELECT poi_id,
    (row_number() OVER (PARTITION BY poi_id ORDER BY similarity DESC, n_shared DESC, other_poi_id))::INT AS poi_rank,
    other_poi_id, n_shared, similarity
FROM shared QUALIFY poi_rank <= 5"""
