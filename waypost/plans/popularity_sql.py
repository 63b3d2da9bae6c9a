"""DuckDB reference SQL for the queries in ``popularity``."""

from waypost.plans.inputs_sql import (
    HAS_COORDINATES,
    IS_ON_GLOBE,
    LOCATION_CTES,
    STATISTIC_AGGREGATES,
    parse_coordinate_sql,
)

CLEANUP_REQUESTS = f"{LOCATION_CTES} SELECT * FROM clean"

DEDUP_GEO_TIME = f"""
SELECT *, count(*) OVER same AS n_rows FROM requests
WINDOW same AS (PARTITION BY ts, {parse_coordinate_sql("latitude")}, {parse_coordinate_sql("longitude")})
QUALIFY row_number() OVER (same ORDER BY request_id) = 1"""

DEDUP_POIS = f"{LOCATION_CTES} SELECT * FROM distinct_pois"

LABEL_NEAREST_POI = f"{LOCATION_CTES} SELECT * FROM labelled"

MIN_DISTANCE_BY_LOCATION = f"""{LOCATION_CTES}
SELECT latitude, longitude, count(DISTINCT request_id) AS n_requests, min(distance) AS distance,
    count(DISTINCT poi_id)::INT AS n_nearest
FROM labelled WHERE {HAS_COORDINATES} GROUP BY latitude, longitude"""

LABEL_GREAT_CIRCLE = f"""{LOCATION_CTES},
arcs AS (
    SELECT p.*, s.poi_id, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(p.latitude - s.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(p.longitude - s.longitude) / 2), 2)
    ))) AS km
    FROM (FROM positions WHERE {IS_ON_GLOBE}) p, (FROM sites WHERE {IS_ON_GLOBE}) s
),
closest AS (
    SELECT latitude, longitude, min(poi_id) AS poi_id, arg_min(km, poi_id) AS distance_km
    FROM (FROM arcs QUALIFY km <= min(km) OVER (PARTITION BY latitude, longitude) + 0.000001) GROUP BY ALL
)
SELECT request_id, poi_id, distance_km, CASE WHEN poi_id IS NOT NULL THEN distance IS NULL END AS differs_from_planar
FROM points LEFT JOIN closest USING (latitude, longitude) LEFT JOIN winners USING (latitude, longitude, poi_id)"""

ANALYZE_POI_DENSITY = f"{LOCATION_CTES} SELECT poi_id, {STATISTIC_AGGREGATES} FROM labelled GROUP BY poi_id"

OUTLIER_THRESHOLD = f"{LOCATION_CTES} SELECT poi_id, avg_distance, stddev_distance, threshold FROM thresholds"

SIGMA_FILTER = f"{LOCATION_CTES} SELECT request_id, poi_id, distance, threshold FROM judged WHERE distance <= threshold"

OUTLIER_REQUESTS = f"""{LOCATION_CTES}
SELECT request_id, poi_id, distance, threshold, sigmas FROM judged WHERE distance > threshold"""

ANALYZE_POI_DENSITY_TRIMMED = f"{LOCATION_CTES} SELECT * EXCLUDE (period) FROM trimmed"

TRIM_UNTIL_STABLE = f"""{LOCATION_CTES},
cuts(poi_id, n_rounds, cut) AS (
    SELECT poi_id, 0, max(distance) FROM labels GROUP BY poi_id
    UNION ALL
    SELECT poi_id, n_rounds + 1, avg(distance) + 3 * stddev_samp(distance) AS next_cut
    FROM cuts JOIN labels USING (poi_id) WHERE distance <= cut
    GROUP BY poi_id, n_rounds HAVING min(distance) < max(distance) AND next_cut < max(distance)
),
last_cuts AS (SELECT poi_id, max(n_rounds) AS n_rounds, min(cut) AS cut FROM cuts GROUP BY poi_id),
kept AS (
    SELECT poi_id, n_rounds, CASE WHEN distance <= cut THEN distance END AS distance
    FROM labels JOIN last_cuts USING (poi_id)
)
SELECT * EXCLUDE (stddev_distance) FROM (
    SELECT poi_id, n_rounds, count(*) - count(distance) AS n_removed, {STATISTIC_AGGREGATES} FROM kept GROUP BY poi_id, n_rounds
)"""

POI_ROBUST_DENSITY = f"""{LOCATION_CTES},
quartiles AS (
    SELECT poi_id, sorted[ceil(len(sorted) * 0.25)::INT] AS q1_distance,
        sorted[ceil(len(sorted) * 0.5)::INT] AS median_distance, sorted[ceil(len(sorted) * 0.75)::INT] AS q3_distance
    FROM (SELECT poi_id, list(distance ORDER BY distance) AS sorted FROM labels GROUP BY poi_id)
),
kept AS (
    SELECT quartiles.*, CASE WHEN distance <= q3_distance + 1.5 * (q3_distance - q1_distance) THEN distance END AS d
    FROM labels JOIN quartiles USING (poi_id)
)
SELECT poi_id, q1_distance, median_distance, q3_distance, count(d) AS n_requests, count(*) - count(d) AS n_removed,
    max(d) AS radius, count(d) / nullif(pi() * max(d) * max(d), 0) AS density
FROM kept GROUP BY ALL"""

DENSITY_MOMENTS = f"""{LOCATION_CTES}
SELECT max(mean_density) AS mean_density, max(stddev_density) AS stddev_density FROM moments"""

DENSITY_ZSCORE = f"{LOCATION_CTES} SELECT poi_id, density, mean_density, stddev_density, z_score, probability FROM scores"

SCORE_POI_POPULARITY = f"{LOCATION_CTES} SELECT poi_id, signed_popularity AS popularity FROM scores ORDER BY poi_id"

POI_POPULARITY_SCALED = f"""{LOCATION_CTES}
SELECT poi_id, density, z_score, popularity,
    CASE WHEN density IS NOT NULL THEN rank() OVER (ORDER BY density DESC NULLS LAST) END AS density_rank
FROM scores"""
