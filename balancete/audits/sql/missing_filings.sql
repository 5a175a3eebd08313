-- Every quarter that a number owes and has not filed, gathered into runs.
WITH owed AS (
    SELECT reg_ans, last_filed,
           unnest(generate_series(first_filed, (SELECT max(quarter_no) FROM dated_ledger))) AS quarter_no
    FROM (SELECT reg_ans, min(quarter_no) AS first_filed, max(quarter_no) AS last_filed FROM dated_ledger GROUP BY ALL)
    WHERE reg_ans IS NOT NULL
), missed AS (
    SELECT *, (quarter_no // 4 * 10 + quarter_no % 4 + 1)::INT AS periodo,
           quarter_no - row_number() OVER (PARTITION BY reg_ans ORDER BY quarter_no) AS run
    FROM owed
    ANTI JOIN dated_ledger USING (reg_ans, quarter_no)
)
SELECT reg_ans, min(periodo) AS from_period, max(periodo) AS to_period, count(*)::INT AS n_quarters,
       bool_or(last_filed > quarter_no) AS resumed
FROM missed
GROUP BY reg_ans, run
