-- The fact rows that differ between the last earlier registry download and the current one.
WITH earlier AS (
    SELECT * EXCLUDE (downloaded_on)
    FROM cleaned_downloads
    WHERE downloaded_on = (SELECT max(downloaded_on) FROM registry_snapshots)
), before AS (
    SELECT l.*, r.* EXCLUDE (reg_op) REPLACE (coalesce(r.cnpj, '') AS cnpj)
    FROM consolidate_expenses l
    LEFT JOIN earlier r ON r.reg_op = l.reg_ans
), after AS (
    SELECT * EXCLUDE (cnpj_invalido) FROM enrich_expenses
), gone AS (
    SELECT * FROM before EXCEPT SELECT * FROM after
), come AS (
    SELECT * FROM after EXCEPT SELECT * FROM before
)
SELECT file_path, line_no, cnpj,
       CASE WHEN gone.ano IS NULL THEN 'inserted' WHEN come.ano IS NULL THEN 'deleted' ELSE 'updated' END AS outcome,
       coalesce(gone.reg_ans, come.reg_ans) AS reg_ans, coalesce(gone.ano, come.ano) AS ano,
       coalesce(gone.trimestre, come.trimestre) AS trimestre,
       coalesce(gone.valor_despesas, come.valor_despesas) AS valor_despesas,
       gone.razao_social AS old_name, gone.uf AS old_uf, come.razao_social AS new_name, come.uf AS new_uf
FROM gone
FULL JOIN come USING (file_path, line_no, cnpj)
