-- Control totals of the three published tables.
WITH counts(table_name, n_offered, n_stored, stored_total) AS (
    SELECT 'dados_cadastrais', (SELECT count(*) FROM clean_registry), count(*), NULL FROM stored_registry_rows
    UNION ALL
    SELECT 'consolidado_despesas', (SELECT count(*) FROM enrich_expenses), count(*), sum(valor_despesas)
    FROM stored_fact_rows
    UNION ALL
    SELECT 'despesas_agregadas', (SELECT count(*) FROM summarize_expenses), count(*), sum(total_despesas)
    FROM stored_summary_rows
)
SELECT table_name, n_offered, n_stored, n_offered - n_stored AS n_refused, stored_total::DECIMAL(25, 2) AS stored_total
FROM counts
