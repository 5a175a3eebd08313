-- States ranked on all rows and on unflagged ones.
WITH states AS (
    SELECT uf, sum(valor_despesas)::DECIMAL(25, 2) AS total_all,
           coalesce(sum(valor_despesas) FILTER (is_clean), 0)::DECIMAL(25, 2) AS total_trusted,
           total_trusted::DOUBLE / nullif(count(DISTINCT [razao_social]) FILTER (is_clean), 0) AS mean_trusted
    FROM (SELECT *, NOT (valor_suspeito OR cnpj_invalido) AS is_clean FROM enrich_expenses)
    GROUP BY uf
)
SELECT *, (rank() OVER (ORDER BY total_all DESC))::INT AS rank_all,
       (rank() OVER (ORDER BY total_trusted DESC))::INT AS rank_trusted
FROM states
