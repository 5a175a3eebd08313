-- Names with several tax ids.
SELECT razao_social, cnpj, reg_ans, uf, sum(valor_despesas)::DECIMAL(25, 2) AS total_despesas,
       count(*) OVER same_name AS n_tax_ids, (sum(sum(valor_despesas)) OVER same_name)::DECIMAL(25, 2) AS name_total
FROM enrich_expenses
WHERE razao_social IS NOT NULL
GROUP BY razao_social, cnpj, reg_ans, uf
WINDOW same_name AS (PARTITION BY razao_social)
QUALIFY n_tax_ids > 1
