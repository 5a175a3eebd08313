-- The value of every date text in any table.
WITH texts AS (
    SELECT data AS text FROM ledger_lines
    UNION SELECT data FROM ledger_refilings
    UNION SELECT data_registro_ans FROM insurer_registry
    UNION SELECT data_registro_ans FROM registry_snapshots
)
SELECT text, CAST(try_strptime(trim(text, ' '), ['%Y-%m-%d', '%d/%m/%Y']) AS DATE) AS day
FROM texts
WHERE regexp_full_match(trim(text, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND NOT contains(text, '0000')
