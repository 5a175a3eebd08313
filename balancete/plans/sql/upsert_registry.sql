-- The last earlier download merged with the current one.
WITH sides AS (
    SELECT *, downloaded_on IS NULL AS incoming
    FROM cleaned_downloads
    WHERE downloaded_on IS NULL OR downloaded_on = (SELECT max(downloaded_on) FROM registry_snapshots)
), cells AS (
    SELECT cnpj, count(*) AS n_sides, count(DISTINCT [text]) AS n_values
    FROM (SELECT COLUMNS(* EXCLUDE (downloaded_on, incoming))::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (cnpj)))
    GROUP BY cnpj, column_name
), changes AS (
    SELECT cnpj, (count(*) FILTER (n_values = 2))::INT AS n_changed FROM cells WHERE n_sides = 2 GROUP BY cnpj
)
SELECT sides.* EXCLUDE (downloaded_on, incoming),
       CASE WHEN n_changed > 0 THEN 'updated' WHEN n_changed = 0 THEN 'unchanged'
            WHEN incoming THEN 'inserted' ELSE 'absent' END AS outcome,
       n_changed
FROM sides
LEFT JOIN changes USING (cnpj)
WHERE incoming OR n_changed IS NULL
