-- Each name, state and year with its quarters side by side.
WITH quarters AS (
    SELECT razao_social, uf, ano, trimestre, sum(valor_despesas)::DECIMAL(25, 2) AS total
    FROM enrich_expenses
    WHERE razao_social IS NOT NULL AND uf IS NOT NULL
    GROUP BY ALL
)
SELECT razao_social, uf, ano,
       max(total) FILTER (trimestre = '1T') AS total_1t, max(total) FILTER (trimestre = '2T') AS total_2t,
       max(total) FILTER (trimestre = '3T') AS total_3t, max(total) FILTER (trimestre = '4T') AS total_4t,
       sum(total)::DECIMAL(25, 2) AS total_year, avg(total) AS quarter_mean, stddev_samp(total) AS quarter_stddev
FROM quarters
GROUP BY ALL
