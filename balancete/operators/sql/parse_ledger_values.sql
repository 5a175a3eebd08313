-- The typed values of every raw ledger line.
SELECT file_path, line_no, data, vl_saldo_inicial, vl_saldo_final, valor_despesas, problem
FROM converted_lines
WHERE file_path IS NOT NULL
