-- Original lines and distinct refiled lines, typed. Refiled ones have a filing_id and no file_path.
WITH lines AS (
    SELECT * FROM ledger_lines
    UNION ALL BY NAME
    SELECT DISTINCT * FROM ledger_refilings
), typed AS (
    SELECT lines.* REPLACE (d.day AS data, opening.amount AS vl_saldo_inicial, closing.amount AS vl_saldo_final),
           lower(nullif(descricao, '')) AS descricao_gastos,
           TRY_CAST(opening.amount - closing.amount AS DECIMAL(15, 2)) AS valor_despesas
    FROM lines
    JOIN amount_readings opening ON opening.text = coalesce(vl_saldo_inicial, '')
    JOIN amount_readings closing ON closing.text = coalesce(vl_saldo_final, '')
    LEFT JOIN date_readings d ON d.text = lines.data
)
SELECT *,
       valor_despesas < 0 AS valor_suspeito,
       CASE WHEN vl_saldo_inicial IS NULL THEN 'bad_opening'
            WHEN vl_saldo_final IS NULL THEN 'bad_closing'
            WHEN valor_despesas IS NULL THEN 'expense_too_large' END AS problem
FROM typed
