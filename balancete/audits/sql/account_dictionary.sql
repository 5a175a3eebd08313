-- Every code with its most frequent wording.
WITH worded AS (
    SELECT cd_conta_contabil, reg_ans,
           nullif(trim(regexp_replace(nfc_normalize(descricao_gastos), '[\s\p{Z}\x0B\x85]+', ' ', 'g')), '') AS text,
           count(text) OVER (PARTITION BY cd_conta_contabil, text) AS n_uses
    FROM consolidate_expenses
    WHERE cd_conta_contabil IS NOT NULL
)
SELECT cd_conta_contabil, first(text ORDER BY n_uses DESC, text) AS wording, count(DISTINCT text) AS n_wordings,
       count(*) AS n_rows, count(DISTINCT reg_ans) AS n_insurers
FROM worded
GROUP BY cd_conta_contabil
