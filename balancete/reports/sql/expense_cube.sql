-- Totals for every subset of state, kind and quarter.
SELECT grouping(uf, modalidade, periodo)::INT AS rolled_up, uf, modalidade, periodo,
       count(*) AS n_rows, count(DISTINCT [razao_social]) AS n_insurers,
       sum(valor_despesas)::DECIMAL(25, 2) AS total_despesas, total_despesas::DOUBLE / n_insurers AS media_por_operadora
FROM (SELECT *, ano::INT * 10 + trimestre[1]::INT AS periodo FROM enrich_expenses)
GROUP BY CUBE (uf, modalidade, periodo)
HAVING n_rows > 0
