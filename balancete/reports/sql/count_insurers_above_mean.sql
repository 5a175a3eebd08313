-- How many names were above the mean in two or more quarters.
SELECT count(*) AS qtd_operadoras
FROM (SELECT razao_social FROM insurer_quarter_totals WHERE acima_media GROUP BY razao_social HAVING count(*) > 1)
