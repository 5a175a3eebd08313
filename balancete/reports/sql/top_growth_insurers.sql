-- The five names that grew most from their first quarter to their last.
SELECT razao_social, crescimento_percentual FROM insurer_growth WHERE despesa_inicial > 0 ORDER BY 2 DESC, 1 LIMIT 5
