-- Ledger rows with a balance that has a decimal point, which was booked ten times too large per decimal.
WITH decimals AS (
    SELECT file_path, line_no, ano, trimestre, raw.reg_ans, raw.vl_saldo_inicial, raw.vl_saldo_final, valor_despesas,
           typed.vl_saldo_inicial AS opening, typed.vl_saldo_final AS closing,
           [length(regexp_extract(coalesce(text, ''), '^[^.,]*[0-9]\.([0-9]{1,2}) *$', 1))
            FOR text IN [raw.vl_saldo_inicial, raw.vl_saldo_final]] AS places
    FROM ledger_lines raw
    JOIN consolidate_expenses typed USING (file_path, line_no)
)
SELECT file_path, line_no, reg_ans, ano, trimestre, vl_saldo_inicial, vl_saldo_final, valor_despesas AS booked_expense,
       (opening * [1, 0.1, 0.01][places[1] + 1]::DECIMAL(3, 2)
        - closing * [1, 0.1, 0.01][places[2] + 1]::DECIMAL(3, 2))::DECIMAL(15, 2) AS likely_expense
FROM decimals
WHERE places <> [0, 0]
