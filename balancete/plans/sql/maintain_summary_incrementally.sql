-- The summary rebuilt from the whole corrected ledger.
SELECT * EXCLUDE (restated) FROM expense_summaries WHERE restated
