-- Concentration measures straight from their definitions, which suits only small data.
WITH markets AS (
    SELECT uf, ano, trimestre, count(*) AS n_insurers, sum(total) AS whole, list(total ORDER BY total DESC) AS totals,
           median(total::DOUBLE) AS median_total
    FROM named_state_totals
    WHERE total > 0
    GROUP BY ALL
)
SELECT uf, ano, trimestre, n_insurers,
       list_sum([pow(x::DOUBLE / whole, 2) FOR x IN totals]) AS herfindahl,
       list_sum([list_sum([abs(x - y) FOR y IN totals]) FOR x IN totals])::DOUBLE / (2 * n_insurers * whole) AS gini,
       list_min([n FOR n IN range(1, n_insurers + 1) IF list_sum(totals[:n]) >= whole * 0.8]) AS n_for_80_percent,
       median_total
FROM markets
