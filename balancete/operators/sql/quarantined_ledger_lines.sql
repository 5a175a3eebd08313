-- Raw lines of kept files that have a problem.
SELECT raw.*, ano, trimestre, problem
FROM ledger_lines raw
JOIN parse_ledger_values USING (file_path, line_no)
JOIN gate_claims_files USING (file_path)
WHERE verdict = 'kept' AND problem IS NOT NULL
