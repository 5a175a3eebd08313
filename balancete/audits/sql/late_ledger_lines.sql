-- Ledger rows by the distance from their date's quarter to their folder's.
SELECT ano, trimestre, (quarter_no - (year(data) * 4 + quarter(data) - 1))::INT AS lag_quarters,
       count(*) AS n_rows, count(DISTINCT reg_ans) AS n_insurers, sum(valor_despesas)::DECIMAL(25, 2) AS total_despesas
FROM dated_ledger
GROUP BY ALL
