-- Each filing's total over all accounts and over those that are nobody's parent.
SELECT reg_ans, ano, trimestre, count(*) AS n_accounts, count(*) FILTER (is_parent IS NULL) AS n_leaves,
       sum(total)::DECIMAL(25, 2) AS total_despesas,
       (sum(total) FILTER (is_parent IS NULL))::DECIMAL(25, 2) AS leaf_total
FROM account_totals
LEFT JOIN (SELECT DISTINCT reg_ans, ano, trimestre, cd_conta_contabil, true AS is_parent FROM account_parents)
    USING (reg_ans, ano, trimestre, cd_conta_contabil)
GROUP BY ALL
