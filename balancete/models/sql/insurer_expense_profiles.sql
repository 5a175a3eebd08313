-- Each registered insurer's absolute expense by account group.
SELECT reg_ans, cd_conta_contabil[:2] AS account_group, sum(abs(valor_despesas))::DECIMAL(25, 2) AS volume,
       volume::DOUBLE / sum(sum(abs(valor_despesas))) OVER (PARTITION BY reg_ans) AS share
FROM consolidate_expenses
WHERE reg_ans IN (SELECT reg_op FROM clean_registry) AND regexp_full_match(cd_conta_contabil, '[0-9][0-9]+')
GROUP BY reg_ans, account_group
HAVING volume > 0
