-- First-to-last growth per valid tax id, over all its numbers.
WITH totals AS (
    SELECT cnpj, periodo, list(DISTINCT reg_ans) AS numbers, sum(valor_despesas)::DECIMAL(25, 2) AS total
    FROM dated_ledger
    JOIN (SELECT DISTINCT reg_op, cnpj FROM validate_tax_ids WHERE verdict = 'valid') ON reg_op = reg_ans
    GROUP BY cnpj, periodo
)
SELECT cnpj, list_unique(flatten(list(numbers)))::BIGINT AS n_registrations,
       min(periodo) AS first_period, max(periodo) AS last_period,
       arg_min(total, periodo) AS despesa_inicial, arg_max(total, periodo) AS despesa_final,
       if(despesa_inicial > 0, 100 * (despesa_final - despesa_inicial)::DOUBLE / despesa_inicial, NULL)
           AS crescimento_percentual
FROM totals
GROUP BY cnpj
