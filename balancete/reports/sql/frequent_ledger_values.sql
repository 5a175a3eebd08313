-- Raw values on at least one percent of all lines.
SELECT column_name, raw_value, count(*) AS est_lines, (SELECT count(*) FROM ledger_lines) AS n_total
FROM (UNPIVOT ledger_lines ON reg_ans, cd_conta_contabil, descricao INTO NAME column_name VALUE raw_value)
GROUP BY column_name, raw_value
HAVING count(*) * 100 >= (SELECT count(*) FROM ledger_lines)
