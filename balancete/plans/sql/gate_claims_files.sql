-- The verdict on every ledger file.
SELECT file_path,
       nullif(regexp_extract(file_path, '^Trimestres/([0-9]{4})/([1-4]T)/[^/]+$', 1), '') AS ano,
       nullif(regexp_extract(file_path, '^Trimestres/([0-9]{4})/([1-4]T)/[^/]+$', 2), '') AS trimestre,
       count(*) AS n_lines,
       count(*) FILTER (is_claim) AS n_claims_lines,
       CASE WHEN ano IS NULL THEN 'stray' WHEN n_claims_lines = 0 THEN 'rejected' ELSE 'kept' END AS verdict
FROM claims_marked_lines
GROUP BY file_path
