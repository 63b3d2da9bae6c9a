"""DuckDB SQL equivalents of the queries in ``reports`` that return exact results."""

from waypost.plans.inputs_sql import (
    HAS_COORDINATES,
    IS_ON_GLOBE,
    LOCATION_CTES,
    STATISTIC_AGGREGATES,
    valid_positions_sql,
    build_location_ctes,
)

REQUEST_QUALITY_REPORT = f"""{LOCATION_CTES},
logged AS (
    SELECT ts::DATE AS request_date, count(*) AS n_rows, count(DISTINCT request_id) AS n_ids FROM requests GROUP BY ALL
),
kept AS (
    SELECT ts::DATE AS day, count(*) AS n_clean, count(*) FILTER (NOT {HAS_COORDINATES}) AS n_unlocated,
        count(*) FILTER ({HAS_COORDINATES} AND NOT {IS_ON_GLOBE}) AS n_off_globe,
        count(*) FILTER (latitude = 0 AND longitude = 0) AS n_at_zero
    FROM points GROUP BY ALL
)
SELECT request_date, n_rows, n_rows - n_ids AS n_redelivered, n_ids - n_clean AS n_duplicates, kept.* EXCLUDE (day)
FROM logged JOIN kept ON request_date IS NOT DISTINCT FROM day"""

APPROX_HOT_LOCATIONS = f"""
SELECT latitude, longitude, count(*) AS n_rows FROM {valid_positions_sql("requests")}
GROUP BY latitude, longitude QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()"""

POI_DAILY_POPULARITY = f"""{build_location_ctes(period="ts::DATE")}
SELECT s.poi_id, s.period AS request_date, s.n_requests, s.density, s.popularity, p.popularity AS previous_popularity
FROM scores s LEFT JOIN scores p ON p.poi_id = s.poi_id AND p.period = s.period - 1"""

POI_ROLLING_DENSITY = f"""{LOCATION_CTES}
SELECT poi_id, request_date, {STATISTIC_AGGREGATES}
FROM (SELECT DISTINCT poi_id, ts::DATE AS request_date FROM labels) JOIN labels USING (poi_id)
WHERE ts::DATE BETWEEN request_date - 6 AND request_date GROUP BY poi_id, request_date"""

POI_TRAFFIC_SPIKES = f"""{LOCATION_CTES},
counts AS (SELECT poi_id, date_trunc('hour', ts) AS hour_start, count(*) AS n FROM labels GROUP BY ALL),
all_hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counts
),
filled AS (
    SELECT poi_id, hour_start, coalesce(n, 0) AS n_requests
    FROM (FROM (SELECT DISTINCT poi_id FROM counts), all_hours) LEFT JOIN counts USING (poi_id, hour_start)
)
SELECT *, avg(n_requests) OVER poi AS mean_requests, stddev_samp(n_requests) OVER poi AS stddev_requests
FROM filled WINDOW poi AS (PARTITION BY poi_id) QUALIFY n_requests > mean_requests + 3 * stddev_requests"""

POI_DISTANCE_RINGS = f"""{LOCATION_CTES}
SELECT *, n_requests / (pi() * (2 * ring_no + 1) / 256) AS ring_density,
    sum(n_requests) OVER (poi ORDER BY ring_no) / sum(n_requests) OVER poi AS cumulative_share
FROM (SELECT poi_id, floor(distance * 16)::INT AS ring_no, count(*) AS n_requests FROM labels GROUP BY ALL)
WINDOW poi AS (PARTITION BY poi_id)"""

REQUEST_DENSITY_GRID = f"""{LOCATION_CTES}
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(longitude * cells_per_degree)::INT AS cell_x, count(*) AS n_requests,
    count(*) * pow(cells_per_degree, 2) AS density, avg(distance) AS avg_distance
FROM points LEFT JOIN minima USING (latitude, longitude), (VALUES (1), (8), (64)) levels(cells_per_degree)
WHERE {IS_ON_GLOBE} GROUP BY cells_per_degree, cell_y, cell_x"""

REGION_DISTANCE_ROLLUP = f"""{LOCATION_CTES}
SELECT ['city', 'province', 'country', 'all'][1 + bit_count(grouping(country, province, city))] AS region_level,
    country, province, city, count(DISTINCT request_id) AS n_requests, count(poi_id) FILTER (tie = 1) AS n_labelled,
    count(DISTINCT poi_id) AS n_pois, avg(distance) FILTER (tie = 1) AS avg_distance, max(distance) AS max_distance
FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS tie FROM labelled)
GROUP BY ROLLUP (country, province, city) HAVING count(*) > 0"""

REQUEST_HOTSPOTS = f"""{LOCATION_CTES},
members AS (
    SELECT [floor(latitude * 64)::INT, floor(longitude * 64)::INT] AS cell, latitude, longitude
    FROM points WHERE {IS_ON_GLOBE}
),
dense AS (SELECT cell FROM members GROUP BY cell HAVING count(*) >= 10),
links AS (
    SELECT a.cell AS here, b.cell AS there FROM dense a, dense b
    WHERE abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
connected(cell, other) AS (FROM links UNION SELECT cell, there FROM connected JOIN links ON here = other)
SELECT head[1] AS cell_y, head[2] AS cell_x, count(DISTINCT cell) AS n_cells, count(*) AS n_requests,
    avg(latitude) AS latitude, avg(longitude) AS longitude
FROM members JOIN (SELECT cell, min(other) AS head FROM connected GROUP BY cell) USING (cell) GROUP BY head"""

CHOOSE_NEW_POI_SITES = f"""{LOCATION_CTES},
cells AS (
    SELECT floor(latitude * 8)::INT AS y, floor(longitude * 8)::INT AS x, count(*) AS n
    FROM points LEFT JOIN minima USING (latitude, longitude)
    WHERE {IS_ON_GLOBE} AND coalesce(distance > 0.5, true) GROUP BY ALL
),
covers AS (
    SELECT s.y, s.x, [c.y, c.x] AS cell, c.n FROM cells s, cells c WHERE abs(s.y - c.y) <= 1 AND abs(s.x - c.x) <= 1
),
picks(pick_no, cell_y, cell_x, n_gained, covered) AS (
    SELECT 0, 0, 0, 0::BIGINT, []::INT[][]
    UNION ALL
    SELECT pick_no + 1, y, x, sum(n)::BIGINT, covered || list(cell) FROM picks, covers
    WHERE pick_no < 10 AND NOT list_contains(covered, cell)
    GROUP BY pick_no, y, x, covered QUALIFY row_number() OVER (ORDER BY sum(n) DESC, y, x) = 1
)
SELECT * EXCLUDE (covered) FROM picks WHERE pick_no > 0"""

POI_TRIP_FLOWS = f"""{LOCATION_CTES},
stops AS (
    SELECT request_id, device_id, ts, min(poi_id) AS poi_id FROM labels
    WHERE distance <= 0.05 AND device_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
trips AS (
    SELECT device_id, poi_id AS from_poi_id, lead(poi_id) OVER device AS to_poi_id,
        (epoch_us(lead(ts) OVER device) - epoch_us(ts)) / 1e6 AS seconds
    FROM stops WINDOW device AS (PARTITION BY device_id ORDER BY ts, request_id)
)
SELECT from_poi_id, to_poi_id, count(*) AS n_trips, count(DISTINCT device_id) AS n_devices, avg(seconds) AS avg_seconds,
    n_trips / sum(n_trips) OVER (PARTITION BY from_poi_id) AS trip_share
FROM trips WHERE from_poi_id <> to_poi_id AND seconds <= 86400 GROUP BY from_poi_id, to_poi_id"""
