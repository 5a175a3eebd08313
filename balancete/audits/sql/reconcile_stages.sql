-- Lines and money per quarter at every stage.
WITH stages AS (
    SELECT ano, trimestre, 'landed' AS stage, verdict, problem
    FROM parse_ledger_values
    JOIN gate_claims_files USING (file_path)
    UNION ALL BY NAME
    SELECT ano, trimestre, 'ledger' AS stage, valor_despesas FROM consolidate_expenses
    UNION ALL BY NAME
    SELECT ano, trimestre, 'fact' AS stage, valor_despesas, razao_social || uf IS NOT NULL AS is_named
    FROM enrich_expenses
)
SELECT ano, trimestre,
       count(*) FILTER (stage = 'landed') AS n_landed,
       count(*) FILTER (verdict <> 'kept') AS n_gated_out,
       count(problem) FILTER (verdict = 'kept') AS n_quarantined,
       count(*) FILTER (stage = 'ledger') AS n_ledger,
       coalesce(sum(valor_despesas) FILTER (stage = 'ledger'), 0)::DECIMAL(25, 2) AS ledger_total,
       count(*) FILTER (stage = 'fact') AS n_fact,
       coalesce(sum(valor_despesas) FILTER (stage = 'fact'), 0)::DECIMAL(25, 2) AS fact_total,
       count(*) FILTER (is_named) AS n_summarised,
       coalesce(sum(valor_despesas) FILTER (is_named), 0)::DECIMAL(25, 2) AS summarised_total
FROM stages
GROUP BY ano, trimestre
