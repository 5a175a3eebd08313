-- The ledger joined to the last download made by the end of each quarter.
WITH dated AS (
    SELECT *, (SELECT max(downloaded_on) FROM registry_snapshots
               WHERE downloaded_on <= last_day(make_date(ano::INT, trimestre[1]::INT * 3, 1))) AS downloaded_on
    FROM consolidate_expenses
)
SELECT file_path, line_no, ano, trimestre, reg_ans, valor_despesas, l.downloaded_on,
       coalesce(cnpj, '') AS cnpj, razao_social, uf
FROM dated l
LEFT JOIN cleaned_downloads r ON r.downloaded_on = l.downloaded_on AND reg_op = reg_ans
