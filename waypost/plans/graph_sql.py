"""DuckDB reference SQL for the exact (non-approximate) queries in ``graph``."""

from waypost.plans.inputs_sql import GRAPH_CTES

LOAD_TASK_IDS = f"""{GRAPH_CTES}
SELECT task_id, count(*) AS n_mentions, count(DISTINCT list_id) AS n_lists FROM mentions GROUP BY task_id"""

LOAD_TASK_GRAPH = f"{GRAPH_CTES} SELECT * FROM edges"

VALIDATE_RELATION_LINES = f"""{GRAPH_CTES}
SELECT line_id, raw_line,
    CASE WHEN NOT is_edge THEN 'malformed'
        WHEN src NOT IN (FROM tasks) AND dst NOT IN (FROM tasks) THEN 'unknown_both'
        WHEN src NOT IN (FROM tasks) THEN 'unknown_src'
        WHEN dst NOT IN (FROM tasks) THEN 'unknown_dst'
        WHEN line_id > min(line_id) OVER (PARTITION BY is_edge, src, dst) THEN 'duplicate' END AS reason
FROM relations QUALIFY reason IS NOT NULL"""

DIRECT_PREREQUISITES = f"""{GRAPH_CTES}
SELECT task_id, coalesce(string_agg(src, ',' ORDER BY src), '') AS prerequisites, count(src) AS n_prerequisites,
    (SELECT count(*) FROM edges e WHERE e.src = task_id) AS n_dependents
FROM tasks LEFT JOIN edges ON dst = task_id GROUP BY task_id"""

TASK_ANCESTORS = f"{GRAPH_CTES} SELECT * FROM lineage WHERE hops > 0"

REDUNDANT_RELATIONS = f"""{GRAPH_CTES},
detours(src, dst, path) AS (
    SELECT src, dst, [dst] FROM edges WHERE src <> dst
    UNION ALL
    SELECT d.src, d.dst, list_append(path, e.src)
    FROM detours d JOIN edges e ON e.dst = path[-1] JOIN lineage ON task_id = e.src AND ancestor_id = d.src
    WHERE (e.src, e.dst) <> (d.src, d.dst) AND path[-1] <> d.src AND NOT list_contains(path, e.src)
)
SELECT src, dst, min(len(path) - 1)::INT AS detour_hops FROM detours WHERE path[-1] = src GROUP BY ALL"""

INDEPENDENT_TASK_GROUPS = f"""{GRAPH_CTES},
links AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
groups(task_id, group_id) USING KEY (task_id) AS (
    SELECT task_id, task_id FROM tasks
    UNION ALL
    SELECT dst, min(changed.group_id)
    FROM groups changed JOIN links ON src = changed.task_id JOIN recurring.groups known ON known.task_id = dst
    WHERE changed.group_id < known.group_id GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""

GRAPH_TASK_LEVELS = f"""{GRAPH_CTES},
cyclic AS (SELECT task_id FROM closure WHERE task_id = ancestor_id)
SELECT task_id,
    CASE WHEN task_id IN (FROM cyclic) THEN 'on_cycle'
        WHEN bool_or(ancestor_id IN (FROM cyclic)) THEN 'blocked' ELSE 'ok' END AS status,
    CASE WHEN NOT bool_or(ancestor_id IN (FROM cyclic)) THEN max(hops) END AS task_level
FROM walks GROUP BY task_id"""

DEPENDENCY_CYCLES = f"""{GRAPH_CTES}
SELECT a.task_id, min(a.ancestor_id) AS cycle_group, count(*) AS group_size
FROM closure a JOIN closure b ON a.task_id = b.ancestor_id AND a.ancestor_id = b.task_id GROUP BY a.task_id"""
