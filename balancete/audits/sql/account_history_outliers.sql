-- Rows more than twenty median deviations from their account's median.
WITH centred AS (
    SELECT *, (valor_despesas * 100)::BIGINT::DOUBLE AS cents, count(*) OVER account AS n_rows,
           median(cents) OVER account AS usual
    FROM consolidate_expenses
    WHERE reg_ans IS NOT NULL AND cd_conta_contabil IS NOT NULL
    WINDOW account AS (PARTITION BY reg_ans, cd_conta_contabil)
), described AS (
    SELECT *, median(abs(cents - usual)) OVER (PARTITION BY reg_ans, cd_conta_contabil) AS spread FROM centred
)
SELECT file_path, line_no, reg_ans, cd_conta_contabil, valor_despesas,
       usual / 100 AS usual_value, spread / 100 AS usual_spread, (cents - usual) / spread AS score
FROM described
WHERE n_rows >= 5 AND spread > 0 AND abs(cents - usual) > 20 * spread
