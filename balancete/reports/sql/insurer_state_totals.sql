-- The facts summed per state and name.
SELECT uf, razao_social, count(*) AS n_rows, sum(valor_despesas)::DECIMAL(25, 2) AS valor_despesas
FROM enrich_expenses
GROUP BY uf, razao_social
