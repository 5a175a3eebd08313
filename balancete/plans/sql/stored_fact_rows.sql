-- The rows of the fact table, without their ids.
SELECT * EXCLUDE (file_path, line_no) REPLACE (nullif(cnpj, '') AS cnpj)
FROM enrich_expenses
WHERE (length(reg_ans) > 10 OR length(cnpj) > 14 OR length(cd_conta_contabil) > 20 OR length(descricao_gastos) > 200)
      IS NOT TRUE
  AND cnpj NOT IN (SELECT entry FROM overlong_registry_values)
