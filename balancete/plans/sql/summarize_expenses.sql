-- Total, mean and deviation per legal name and state.
SELECT * EXCLUDE (restated, n_rows) FROM expense_summaries WHERE NOT restated
