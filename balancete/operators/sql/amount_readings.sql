-- The value of every balance text of the ledger and the refilings; the empty text stands for null.
WITH texts AS (
    SELECT unnest([coalesce(vl_saldo_inicial, ''), coalesce(vl_saldo_final, '')]) AS text FROM ledger_lines
    UNION
    SELECT unnest([coalesce(vl_saldo_inicial, ''), coalesce(vl_saldo_final, '')]) FROM ledger_refilings
), plain AS (
    SELECT text, trim(replace(replace(regexp_replace(text, 'R\$ ?', '', 'g'), '.', ''), ',', '.'), ' ') AS number
    FROM texts
)
SELECT text,
       TRY_CAST(CASE WHEN text = '' THEN 0
                     WHEN regexp_full_match(number, '[+-]?[0-9]+(\.[0-9]+)?')
                     THEN round(TRY_CAST(regexp_extract(number, '^[^.]*(\..{1,3})?') AS DECIMAL(38, 3)), 2)
                END AS DECIMAL(15, 2)) AS amount
FROM plain
