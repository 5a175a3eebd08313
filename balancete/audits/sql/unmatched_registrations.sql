-- Ledger numbers without a registry entry.
SELECT reg_ans,
       CASE WHEN reg_ans IS NULL THEN 'missing'
            WHEN reg_ans IN (SELECT registro_operadora FROM insurer_registry) THEN 'superseded'
            WHEN trim(reg_ans, ' ') IN (SELECT reg_op FROM clean_registry) THEN 'padded'
            WHEN reg_ans IN (SELECT registro_operadora FROM registry_snapshots) THEN 'delisted'
            ELSE 'unknown' END AS cause,
       count(*) AS n_rows, sum(valor_despesas)::DECIMAL(25, 2) AS total_despesas,
       min(periodo) AS first_period, max(periodo) AS last_period
FROM dated_ledger
ANTI JOIN clean_registry ON reg_op = reg_ans
GROUP BY reg_ans
