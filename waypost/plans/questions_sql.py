"""DuckDB SQL equivalents of the queries in ``questions``. Run orders are not unique, so they have no equivalent."""

from waypost.plans.inputs_sql import GRAPH_CTES

_QUESTION_CTES = f"""{GRAPH_CTES},
trails(question_id, goal_id, path) AS (
    SELECT question_id, goal_id, [start_id] FROM asked
    UNION ALL
    SELECT question_id, goal_id, list_append(path, dst)
    FROM trails JOIN edges ON src = path[-1] JOIN lineage ON task_id = goal_id AND ancestor_id = dst
    WHERE src <> goal_id AND NOT list_contains(path, dst)
),
paths AS (
    SELECT question_id, path, array_to_string(path, ',') AS task_path, (len(path) - 1)::INT AS hops,
        len(path) = min(len(path)) OVER (PARTITION BY question_id) AS is_shortest
    FROM trails WHERE path[-1] = goal_id
),
stops AS (
    SELECT question_id, task_path, unnest(range(1, len(path)))::INT AS stop_no, unnest(path[2:]) AS task_id
    FROM paths WHERE is_shortest
),
feeders AS (SELECT dst AS task_id, count(*) AS n_feeders FROM edges GROUP BY dst),
arrangements(task_id, ordering) AS (
    SELECT DISTINCT task_id, []::VARCHAR[] FROM stops
    UNION ALL
    SELECT task_id, list_append(ordering, src) FROM arrangements JOIN edges ON dst = task_id
    WHERE NOT list_contains(ordering, src)
),
orderings AS (SELECT task_id, ordering FROM arrangements JOIN feeders USING (task_id) WHERE len(ordering) = n_feeders),
growing(question_id, task_path, path, n_stops, steps) AS (
    SELECT question_id, task_path, path, 0, []::VARCHAR[] FROM paths WHERE is_shortest
    UNION ALL
    SELECT question_id, task_path, path, n_stops + 1, steps || ordering
    FROM growing JOIN orderings ON task_id = path[n_stops + 2]
),
sequences AS (
    SELECT question_id, task_path, list_append(steps, path[-1]) AS steps FROM growing WHERE n_stops = len(path) - 1
),
required AS (
    SELECT question_id, ancestor_id AS task_id FROM asked JOIN lineage ON task_id = goal_id
    EXCEPT SELECT question_id, ancestor_id FROM asked JOIN lineage ON task_id = start_id WHERE hops > 0
),
workloads AS (SELECT question_id, count(*) AS n_required, list(task_id) AS needed FROM required GROUP BY ALL),
required_edges AS (
    SELECT a.question_id, src, dst
    FROM edges JOIN required a ON a.task_id = dst JOIN required b ON b.task_id = src AND b.question_id = a.question_id
),
chains(question_id, is_forward, task_id, hops) AS (
    SELECT question_id, unnest([true, false]), task_id, 0 FROM required
    UNION
    SELECT question_id, is_forward, if(is_forward, dst, src), hops + 1
    FROM chains JOIN required_edges USING (question_id) JOIN workloads USING (question_id)
    WHERE task_id = if(is_forward, src, dst) AND hops < n_required
),
levels AS (
    SELECT question_id, task_id, nullif(max(hops) FILTER (is_forward), n_required)::INT AS task_level,
        max(hops) FILTER (NOT is_forward) AS hops_after
    FROM chains JOIN workloads USING (question_id) GROUP BY question_id, task_id, n_required
)"""

SHORTEST_TASK_PATHS = (
    f"{_QUESTION_CTES} SELECT question_id, task_path, hops FROM paths WHERE is_shortest"
)

ALL_TASK_PATHS = (
    f"{_QUESTION_CTES} SELECT question_id, task_path, hops, is_shortest FROM paths"
)

PATH_VERTICES = f"{_QUESTION_CTES} SELECT * FROM stops"

UNAVOIDABLE_TASKS = f"""{_QUESTION_CTES}
SELECT question_id, task_id, min(list_position(path, task_id) - 1)::INT AS hops_from_start
FROM (SELECT question_id, path, unnest(path[2:-2]) AS task_id FROM paths)
    JOIN (SELECT question_id, count(*) AS n_paths FROM paths GROUP BY ALL) USING (question_id)
GROUP BY question_id, task_id, n_paths HAVING count(*) = n_paths"""

STEP_SEQUENCE_COUNTS = f"""{_QUESTION_CTES},
weights AS (
    SELECT question_id, task_path, product(list_product(range(1, n_feeders + 1))) AS n_sequences
    FROM stops JOIN feeders USING (task_id) GROUP BY ALL
),
counts AS (
    SELECT question_id, hops, count(*) AS n_paths, sum(coalesce(n_sequences, 1)) AS n_sequences
    FROM paths LEFT JOIN weights USING (question_id, task_path) WHERE is_shortest GROUP BY question_id, hops
)
SELECT question_id,
    CASE WHEN asked.goal_id IS NULL THEN 'invalid' WHEN hops IS NULL THEN 'unreachable' ELSE 'ok' END AS status,
    hops, coalesce(n_paths, 0)::DOUBLE AS n_paths, coalesce(n_sequences, 0)::DOUBLE AS n_sequences
FROM questions LEFT JOIN asked USING (question_id) LEFT JOIN counts USING (question_id)"""

PREREQUISITE_ORDERINGS = f"{_QUESTION_CTES} SELECT task_id, array_to_string(ordering, ',') AS ordering FROM orderings"

DEPENDENCY_STEP_SEQUENCES = f"""{_QUESTION_CTES}
SELECT question_id, task_path, array_to_string(steps, ',') AS step_sequence, len(steps)::INT AS n_steps
FROM sequences"""

AUDIT_STEP_SEQUENCES = f"""{_QUESTION_CTES},
rules AS (SELECT question_id, list([src, dst]) AS pairs FROM required_edges GROUP BY ALL),
checked AS (
    SELECT question_id, task_path, len(list_filter(needed, lambda task: NOT list_contains(steps, task))) AS n_missing,
        len(list_filter(pairs, lambda p: list_position(steps, p[1]) >= list_position(steps, p[2]))) AS n_broken
    FROM sequences JOIN workloads USING (question_id) LEFT JOIN rules USING (question_id)
)
SELECT question_id, task_path, count(*)::DOUBLE AS n_sequences, n_missing AS n_missing_tasks,
    (count(*) FILTER (n_missing = 0 AND coalesce(n_broken, 0) = 0))::DOUBLE AS n_runnable
FROM checked GROUP BY ALL"""

REQUIRED_TASKS = f"{_QUESTION_CTES} SELECT * FROM required"

CYCLE_BLOCKED_QUESTIONS = f"""{_QUESTION_CTES}
SELECT question_id, count(*) AS n_blocked_tasks FROM levels WHERE task_level IS NULL GROUP BY ALL"""

REQUIRED_TASK_LEVELS = (
    f"{_QUESTION_CTES} SELECT question_id, task_id, task_level FROM levels"
)

CRITICAL_TASKS = f"""{_QUESTION_CTES}
SELECT question_id, task_id, task_level AS earliest_level, max(task_level) OVER question - hops_after AS latest_level,
    latest_level - earliest_level AS slack
FROM levels WINDOW question AS (PARTITION BY question_id) QUALIFY bool_and(task_level IS NOT NULL) OVER question"""
