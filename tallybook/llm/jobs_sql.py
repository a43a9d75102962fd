"""Brute-force (all-pairs) reference queries for the similarity joins, in DuckDB SQL."""

_COMPONENTS = """
reach(id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
classes AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
    FROM reach GROUP BY id
)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),{_COMPONENTS}
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
       coalesce(n_links, 0) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN classes ON id = doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE sound AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM sound a JOIN sound b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),{_COMPONENTS}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(component_id, vec_id) AS component_id,
       coalesce(classes.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN classes ON id = vec_id
"""
