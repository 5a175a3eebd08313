-- The ledger with its registry entries.
SELECT l.*, r.* EXCLUDE (reg_op) REPLACE (coalesce(r.cnpj, '') AS cnpj),
       coalesce(r.cnpj, '') NOT IN (SELECT cnpj FROM validate_tax_ids WHERE verdict = 'valid') AS cnpj_invalido
FROM consolidate_expenses l
LEFT JOIN clean_registry r ON r.reg_op = l.reg_ans
