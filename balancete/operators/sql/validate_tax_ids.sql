-- The verdict on every raw row's tax id.
WITH ids AS (
    SELECT registro_operadora AS reg_op, cnpj AS cnpj_raw, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS id
    FROM insurer_registry
), remainders AS (
    SELECT *,
           [TRY_CAST(digit AS INT) FOR digit IN string_split(id, '')] AS digits,
           list_sum([digits[i] * [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 13)]) % 11 AS r1,
           list_sum([digits[i] * [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 14)]) % 11 AS r2
    FROM ids
)
SELECT reg_op, cnpj_raw, id AS cnpj,
       CASE WHEN id = '' THEN 'empty'
            WHEN length(id) <> 14 THEN 'wrong_length'
            WHEN list_unique(digits) = 1 THEN 'repeated_digit'
            WHEN digits[13:14] <> [if(r1 < 2, 0, 11 - r1), if(r2 < 2, 0, 11 - r2)] THEN 'wrong_check_digits'
            ELSE 'valid' END AS verdict,
       verdict <> 'valid' AS cnpj_invalido
FROM remainders
