-- The five largest names of every state and quarter.
SELECT uf, ano, trimestre, (row_number() OVER (market ORDER BY total DESC, razao_social))::INT AS place,
       razao_social, total AS total_despesas,
       if(sum(total) OVER market > 0, total::DOUBLE / sum(total) OVER market, NULL) AS state_share
FROM named_state_totals
WINDOW market AS (PARTITION BY uf, ano, trimestre)
QUALIFY place <= 5
