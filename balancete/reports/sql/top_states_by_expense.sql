-- The five states with the most expense.
SELECT uf, sum(valor_despesas)::DECIMAL(25, 2) AS total_despesas_uf,
       total_despesas_uf::DOUBLE / count(DISTINCT [razao_social]) AS media_por_operadora
FROM enrich_expenses
GROUP BY uf
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 5
