-- Each restated quarter before and after its winning filing.
WITH sides AS (
    SELECT *, valor_despesas AS earlier FROM consolidate_expenses
    UNION ALL BY NAME
    SELECT *, valor_despesas AS later FROM apply_refilings
), accounts AS (
    SELECT reg_ans, ano, trimestre, sum(earlier) AS earlier, sum(later) AS later
    FROM sides
    GROUP BY reg_ans, ano, trimestre, cd_conta_contabil
)
SELECT reg_ans, ano, trimestre, filing_id, n_filings,
       sum(earlier)::DECIMAL(25, 2) AS total_before,
       sum(later)::DECIMAL(25, 2) AS total_after,
       (coalesce(total_after, 0) - coalesce(total_before, 0))::DECIMAL(25, 2) AS difference,
       count(*) FILTER (earlier IS DISTINCT FROM later) AS n_accounts_changed
FROM winning_filings
LEFT JOIN accounts USING (reg_ans, ano, trimestre)
GROUP BY reg_ans, ano, trimestre, filing_id, n_filings
