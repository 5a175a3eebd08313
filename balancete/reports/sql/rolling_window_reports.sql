-- The three headline reports for each window of three quarters.
WITH facts AS (
    SELECT razao_social, uf, valor_despesas, ano::INT * 10 + trimestre[1]::INT AS periodo FROM enrich_expenses
), spans AS (
    SELECT periodo AS end_period, lag(periodo, 2, 0) OVER (ORDER BY periodo) AS start_period
    FROM (SELECT DISTINCT periodo FROM facts)
), seen AS (
    SELECT * FROM facts JOIN spans ON periodo BETWEEN start_period AND end_period
), totals AS (
    SELECT end_period, razao_social, periodo, sum(valor_despesas) AS total,
           total * count(*) OVER same_quarter > sum(sum(valor_despesas)) OVER same_quarter AS above
    FROM seen
    GROUP BY end_period, razao_social, periodo
    WINDOW same_quarter AS (PARTITION BY end_period, periodo)
), series AS (
    SELECT end_period, razao_social, list(total ORDER BY periodo) AS totals, count(*) FILTER (above) AS n_above
    FROM totals
    GROUP BY ALL
), measures(end_period, report, subject, measure) AS (
    SELECT end_period, 'growth', razao_social, 100 * (totals[-1] - totals[1])::DOUBLE / totals[1]
    FROM series
    WHERE razao_social IS NOT NULL AND totals[1] > 0
    UNION ALL
    SELECT end_period, 'states', uf, sum(valor_despesas)::DOUBLE FROM seen GROUP BY end_period, uf
    UNION ALL
    SELECT end_period, 'above_mean', NULL, count(*) FILTER (n_above >= 2) FROM series GROUP BY end_period
)
SELECT end_period, report,
       (row_number() OVER (PARTITION BY end_period, report ORDER BY measure DESC, subject NULLS LAST))::INT AS place,
       subject, measure
FROM measures
QUALIFY place <= 5
