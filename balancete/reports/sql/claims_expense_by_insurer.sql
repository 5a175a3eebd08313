-- Claims lines against all lines, per number and quarter.
SELECT l.reg_ans, ano, trimestre, count(*) FILTER (is_claim) AS n_claims_rows,
       coalesce(sum(valor_despesas) FILTER (is_claim), 0)::DECIMAL(25, 2) AS claims_total,
       sum(valor_despesas)::DECIMAL(25, 2) AS total_despesas,
       if(total_despesas > 0, claims_total::DOUBLE / total_despesas, NULL) AS claims_share
FROM consolidate_expenses l
JOIN claims_marked_lines USING (file_path, line_no)
GROUP BY l.reg_ans, ano, trimestre
