-- The ledger with every restated quarter replaced by its winning filing.
SELECT filing_id, data, reg_ans, nullif(cd_conta_contabil, '') AS cd_conta_contabil, descricao_gastos,
       vl_saldo_inicial, vl_saldo_final, valor_despesas, valor_suspeito, ano, trimestre
FROM converted_lines
SEMI JOIN winning_filings USING (reg_ans, ano, trimestre, filing_id)
WHERE problem IS NULL
UNION ALL BY NAME
SELECT * EXCLUDE (file_path, line_no)
FROM consolidate_expenses
ANTI JOIN winning_filings USING (reg_ans, ano, trimestre)
