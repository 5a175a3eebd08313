-- What relates to the largest complete expense.
WITH probe AS (
    SELECT * FROM enrich_expenses
    WHERE data IS NOT NULL AND razao_social IS NOT NULL AND uf IS NOT NULL
    ORDER BY valor_despesas DESC, file_path, line_no, cnpj
    LIMIT 1
), compared AS (
    SELECT valor_despesas,
           data = (SELECT data FROM probe) AS data,
           reg_ans = (SELECT reg_ans FROM probe) AS reg_ans,
           cnpj = (SELECT cnpj FROM probe) AS cnpj,
           razao_social = (SELECT razao_social FROM probe) AS razao_social,
           uf = (SELECT uf FROM probe) AS uf,
           ano || trimestre = (SELECT ano || trimestre FROM probe) AS period,
           ano || trimestre || reg_ans = (SELECT ano || trimestre || reg_ans FROM probe) AS period_insurer,
           valor_suspeito AS suspicious
    FROM enrich_expenses
    WHERE EXISTS (SELECT * FROM probe)
)
SELECT lookup, count(*) FILTER (found) AS n_rows,
       coalesce(sum(valor_despesas) FILTER (found), 0)::DECIMAL(25, 2) AS total_despesas
FROM (UNPIVOT compared ON COLUMNS(* EXCLUDE (valor_despesas)) INTO NAME lookup VALUE found)
GROUP BY lookup
