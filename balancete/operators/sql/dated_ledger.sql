-- The ledger with its quarter as a readable key and as a count of quarters.
SELECT *, ano::INT * 10 + trimestre[1]::INT AS periodo, ano::INT * 4 + trimestre[1]::INT - 1 AS quarter_no
FROM consolidate_expenses
