"""Brute-force DuckDB SQL reference implementations of the ``benchmark_overlap`` and ``embedding_groups`` queries."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL SELECT NULL, item_id, true, text FROM benchmark
), split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sized AS (
    SELECT doc_id, item_id, is_item, words, width, unnest(range(1, len(words) - width + 2)) AS first
    FROM split, (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0)
    WHERE NOT is_item OR width = least(len(words), 10)
), windows AS (
    SELECT * EXCLUDE (words), array_to_string(words[first : first + width - 1], ' ') AS passage FROM sized
), hits AS (
    SELECT document.doc_id, item.item_id::VARCHAR AS item_id,
        unnest(range(document.first, document.first + document.width)) AS position
    FROM windows document JOIN windows item USING (passage) WHERE item.is_item AND NOT document.is_item
), found AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id) WHERE NOT is_item
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
        AND len([value FOR value IN embedding IF value <> 0]) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id AS src, other.vec_id AS dst FROM usable one JOIN usable other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS src FROM embeddings
    UNION SELECT vec_id, dst FROM reached JOIN links USING (src)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.src = vec_id) AS n_links, min(src) AS component_id,
    vec_id = min(src) AS kept
FROM reached GROUP BY vec_id
"""
