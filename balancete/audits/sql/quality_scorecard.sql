-- Flags per state and quarter.
SELECT uf, ano, trimestre, count(*) AS n_rows,
       count(*) FILTER (valor_suspeito) AS n_suspicious,
       count(*) FILTER (cnpj_invalido) AS n_invalid,
       count(*) FILTER (data IS NULL) AS n_undated,
       coalesce(sum(valor_despesas) FILTER (valor_suspeito), 0)::DECIMAL(25, 2) AS suspicious_total,
       coalesce(sum(valor_despesas) FILTER (cnpj_invalido), 0)::DECIMAL(25, 2) AS invalid_total,
       count(DISTINCT reg_ans) FILTER (valor_suspeito OR cnpj_invalido) AS n_flagged_insurers,
       avg(if(valor_suspeito OR cnpj_invalido, 0, 1)) AS clean_share
FROM enrich_expenses
GROUP BY uf, ano, trimestre
