-- Each name's quarterly total against the quarter's mean.
SELECT razao_social, ano, trimestre, ano::INT * 10 + trimestre[1]::INT AS periodo,
       count(*) AS n_rows,
       sum(valor_despesas)::DECIMAL(25, 2) AS total_trimestre,
       avg(sum(valor_despesas)) OVER same_quarter AS media_geral,
       sum(valor_despesas) * count(*) OVER same_quarter > sum(sum(valor_despesas)) OVER same_quarter AS acima_media
FROM enrich_expenses
GROUP BY razao_social, ano, trimestre
WINDOW same_quarter AS (PARTITION BY ano, trimestre)
