-- Parents that differ from the sum of their children.
SELECT reg_ans, ano, trimestre, cd_conta_contabil, count(*) AS n_children, total AS parent_total,
       sum(child_total)::DECIMAL(25, 2) AS children_total, (total - children_total)::DECIMAL(25, 2) AS difference
FROM account_totals
JOIN account_parents USING (reg_ans, ano, trimestre, cd_conta_contabil)
GROUP BY reg_ans, ano, trimestre, cd_conta_contabil, total
HAVING difference <> 0
