-- Loose ledger files, newest first.
SELECT file_path, split_part(file_path, '/', 2) AS ano, split_part(file_path, '/', 3) AS trimestre,
       split_part(file_path, '.', -1) AS file_format, octet_length(file_bytes) AS n_bytes,
       row_number() OVER (ORDER BY ano DESC, trimestre DESC, file_path) AS recency,
       recency <= 3 AS selected
FROM landing_files
WHERE regexp_full_match(file_path, 'Trimestres/[0-9]{4}/[1-4]T/[^/]*\.(csv|txt|xlsx)')
