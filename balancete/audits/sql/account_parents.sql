-- Every account that has a parent, with the longest other code of its filing that starts its own.
SELECT reg_ans, ano, trimestre, c.cd_conta_contabil AS child, c.total AS child_total,
       max(p.cd_conta_contabil) AS cd_conta_contabil
FROM account_totals c
JOIN account_totals p USING (reg_ans, ano, trimestre)
WHERE starts_with(c.cd_conta_contabil, p.cd_conta_contabil) AND c.cd_conta_contabil <> p.cd_conta_contabil
GROUP BY ALL
