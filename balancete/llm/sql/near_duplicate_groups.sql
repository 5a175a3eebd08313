WITH RECURSIVE split_texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lower_cased_documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', unnest(words[:greatest(len(words) - 1, 1)]), unnest(words[2:])) AS shingle
    FROM split_texts
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), members AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM members one JOIN members other USING (shingle)
    GROUP BY a, b, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reachable (doc_id, reached) AS (
    SELECT a, b FROM links
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
), lowest AS (
    SELECT doc_id, min(reached) AS reached FROM reachable GROUP BY doc_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, coalesce(reached, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN lowest USING (doc_id)
