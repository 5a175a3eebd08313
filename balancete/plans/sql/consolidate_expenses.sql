-- The usable lines of kept files.
SELECT file_path, line_no, data, nullif(reg_ans, '') AS reg_ans, nullif(cd_conta_contabil, '') AS cd_conta_contabil,
       descricao_gastos, vl_saldo_inicial, vl_saldo_final, valor_despesas, valor_suspeito, files.ano, files.trimestre
FROM converted_lines
JOIN gate_claims_files files USING (file_path)
WHERE verdict = 'kept' AND problem IS NULL
