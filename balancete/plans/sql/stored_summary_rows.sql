-- The rows of the summary table, without their ids.
SELECT razao_social, uf, total_despesas::DECIMAL(15, 2) AS total_despesas, media_trimestral,
       desvio_padrao::DECIMAL(15, 2) AS desvio_padrao
FROM summarize_expenses s
WHERE length(razao_social) <= 150 AND length(uf) <= 2
  AND abs(s.total_despesas) < 1e13 AND coalesce(s.desvio_padrao, 0) < 1e13
