-- Observed against expected leading digits, per number.
WITH digits AS (
    SELECT reg_ans, count(*) AS n_rows, histogram(regexp_extract(valor_despesas::VARCHAR, '[1-9]')::INT) AS counts
    FROM consolidate_expenses
    WHERE reg_ans IS NOT NULL AND valor_despesas <> 0
    GROUP BY reg_ans
    HAVING n_rows >= 100
), compared AS (
    SELECT reg_ans, n_rows, coalesce(counts[digit::INT], 0) AS observed, n_rows * log10((digit + 1) / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM digits)
)
SELECT reg_ans, n_rows, sum(pow(observed - expected, 2) / expected) AS chi_square,
       avg(abs(observed - expected) / n_rows) AS mean_gap
FROM compared
GROUP BY reg_ans, n_rows
