-- The newest corrected filing of every number and quarter.
SELECT reg_ans, ano, trimestre, first(filing_id ORDER BY filed_at DESC, filing_id DESC) AS filing_id,
       max(filed_at) AS filed_at, count(DISTINCT filing_id) AS n_filings
FROM ledger_refilings
WHERE reg_ans <> ''
GROUP BY reg_ans, ano, trimestre
