-- Each name's quarter beside its earlier ones, at distances in calendar quarters.
WITH pairs AS (
    SELECT razao_social, t.periodo, t.total_trimestre, e.total_trimestre AS earlier, e.ano = t.ano AS same_year,
           (t.periodo // 10 - e.periodo // 10) * 4 + t.periodo % 10 - e.periodo % 10 AS distance,
           if(earlier > 0, 100 * (t.total_trimestre - earlier)::DOUBLE / earlier, NULL) AS change
    FROM insurer_quarter_totals t
    JOIN insurer_quarter_totals e USING (razao_social)
    WHERE e.periodo <= t.periodo
)
SELECT razao_social, periodo, total_trimestre,
       max(change) FILTER (distance = 1) AS quarter_change_pct,
       max(change) FILTER (distance = 4) AS year_change_pct,
       (sum(earlier) FILTER (same_year))::DECIMAL(25, 2) AS year_to_date,
       (sum(earlier) FILTER (distance < 4))::DECIMAL(25, 2) AS trailing_total,
       (count(*) FILTER (distance < 4))::INT AS n_trailing
FROM pairs
GROUP BY razao_social, periodo, total_trimestre
