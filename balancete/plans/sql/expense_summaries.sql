-- The summary of the ledger as first filed, and as restated by corrected filings.
WITH ledgers AS (
    SELECT false AS restated, reg_ans, valor_despesas FROM consolidate_expenses
    UNION ALL
    SELECT true, reg_ans, valor_despesas FROM apply_refilings
), sums AS (
    SELECT restated, razao_social, uf, count(*) AS n_rows, sum(valor_despesas) AS total,
           stddev_samp(valor_despesas * 100) AS deviation_cents, CAST(abs(total) * 100 AS HUGEINT) AS cents
    FROM ledgers
    JOIN clean_registry ON reg_op = reg_ans
    WHERE razao_social IS NOT NULL AND uf IS NOT NULL
    GROUP BY restated, razao_social, uf
)
SELECT restated, razao_social, uf, total::DECIMAL(25, 2) AS total_despesas,
       CAST(sign(total) * (cents // n_rows + (2 * (cents % n_rows) + cents // n_rows % 2 > n_rows)::INT)::BIGINT * 0.01
            AS DECIMAL(15, 2)) AS media_trimestral,
       round_even(deviation_cents, 0) / 100 AS desvio_padrao,
       n_rows
FROM sums
