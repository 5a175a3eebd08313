-- What the three published tables hold per legal name and state.
WITH registered AS (
    SELECT razao_social, uf, count(*) AS n FROM stored_registry_rows GROUP BY ALL
), filed AS (
    SELECT razao_social, uf, count(*) AS n, sum(valor_despesas) AS total FROM stored_fact_rows GROUP BY ALL
), pairs AS (
    SELECT razao_social, uf FROM registered
    UNION SELECT razao_social, uf FROM filed
    UNION SELECT razao_social, uf FROM stored_summary_rows
)
SELECT p.razao_social, p.uf, coalesce(r.n, 0) AS n_registrations, coalesce(f.n, 0) AS n_rows,
       f.total::DECIMAL(25, 2) AS fact_total, s.total_despesas::DECIMAL(25, 2) AS summary_total,
       (coalesce(s.total_despesas, 0) - coalesce(f.total, 0))::DECIMAL(25, 2) AS difference
FROM pairs p
LEFT JOIN registered r ON r.razao_social IS NOT DISTINCT FROM p.razao_social AND r.uf IS NOT DISTINCT FROM p.uf
LEFT JOIN filed f ON f.razao_social IS NOT DISTINCT FROM p.razao_social AND f.uf IS NOT DISTINCT FROM p.uf
LEFT JOIN stored_summary_rows s ON s.razao_social = p.razao_social AND s.uf = p.uf
