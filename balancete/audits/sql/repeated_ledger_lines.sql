-- Groups of equal ledger rows.
SELECT ano, trimestre, reg_ans, cd_conta_contabil, data, descricao_gastos, vl_saldo_inicial, vl_saldo_final,
       count(*) AS n_copies, count(DISTINCT file_path) AS n_files,
       min(file_path) AS first_file, first(line_no ORDER BY file_path, line_no) AS first_line,
       (sum(valor_despesas) - min(valor_despesas))::DECIMAL(25, 2) AS excess
FROM consolidate_expenses
GROUP BY ALL
HAVING n_copies > 1
