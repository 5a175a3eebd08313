-- The names above the mean twice or more, with their longest, then latest, run.
WITH above AS (
    SELECT razao_social, periodo,
           periodo // 10 * 4 + periodo % 10 - row_number() OVER (PARTITION BY razao_social ORDER BY periodo) AS run
    FROM insurer_quarter_totals
    WHERE acima_media
), best AS (
    SELECT razao_social, count(*) AS longest_streak, min(periodo) AS streak_from, max(periodo) AS streak_to
    FROM above
    GROUP BY razao_social, run
    QUALIFY row_number() OVER (PARTITION BY razao_social ORDER BY longest_streak DESC, streak_to DESC) = 1
)
SELECT t.razao_social, count(*) AS n_quarters, count(*) FILTER (acima_media) AS n_above,
       longest_streak, streak_from, streak_to
FROM insurer_quarter_totals t
JOIN best ON best.razao_social IS NOT DISTINCT FROM t.razao_social
GROUP BY ALL
HAVING n_above >= 2
