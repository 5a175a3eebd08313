-- The sums of every account of every filing.
SELECT reg_ans, ano, trimestre, quarter_no, cd_conta_contabil,
       sum(vl_saldo_inicial)::DECIMAL(25, 2) AS opening, sum(vl_saldo_final)::DECIMAL(25, 2) AS closing,
       sum(valor_despesas)::DECIMAL(25, 2) AS total
FROM dated_ledger
WHERE reg_ans IS NOT NULL AND cd_conta_contabil IS NOT NULL
GROUP BY ALL
