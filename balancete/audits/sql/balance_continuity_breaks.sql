-- Openings that differ from the closing of the calendar quarter before.
SELECT reg_ans, cd_conta_contabil, later.ano, later.trimestre, earlier.closing AS previous_closing, later.opening,
       (later.opening - earlier.closing)::DECIMAL(25, 2) AS difference
FROM account_totals later
JOIN account_totals earlier USING (reg_ans, cd_conta_contabil)
WHERE later.quarter_no = earlier.quarter_no + 1 AND later.opening <> earlier.closing
