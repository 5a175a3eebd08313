-- Days from each quarter's end to the landing of a number's last line.
WITH delays AS (
    SELECT reg_ans, (max(landed_at)::DATE - last_day(make_date(ano::INT, trimestre[1]::INT * 3, 1)))::INT AS delay
    FROM ledger_lines
    JOIN gate_claims_files USING (file_path)
    WHERE verdict = 'kept' AND reg_ans <> ''
    GROUP BY reg_ans, ano, trimestre
)
SELECT reg_ans, count(*) AS n_quarters, count(*) FILTER (delay > 90) AS n_overdue,
       avg(delay) AS mean_days, max(delay) AS longest_days
FROM delays
GROUP BY reg_ans
