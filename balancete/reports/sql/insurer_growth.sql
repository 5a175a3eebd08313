-- Each name's first and last quarter.
SELECT razao_social, min(periodo) AS first_period, max(periodo) AS last_period,
       first(total_trimestre ORDER BY periodo) AS despesa_inicial,
       last(total_trimestre ORDER BY periodo) AS despesa_final,
       if(despesa_inicial > 0, 100 * (despesa_final - despesa_inicial)::DOUBLE / despesa_inicial, NULL)
           AS crescimento_percentual
FROM insurer_quarter_totals
WHERE razao_social IS NOT NULL
GROUP BY razao_social
