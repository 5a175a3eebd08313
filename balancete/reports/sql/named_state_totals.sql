-- The total of every named insurer per state and quarter.
SELECT uf, ano, trimestre, razao_social, sum(valor_despesas)::DECIMAL(25, 2) AS total
FROM enrich_expenses
WHERE razao_social IS NOT NULL AND uf IS NOT NULL
GROUP BY ALL
