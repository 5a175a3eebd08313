-- Short tax ids whose check digits hold once a digit, or zeros, are put in front.
WITH padded AS (
    SELECT reg_op, razao_social, cnpj, lpad(cnpj, 14, filler::VARCHAR) AS restored_cnpj,
           [digit::INT FOR digit IN string_split(restored_cnpj, '')] AS digits
    FROM (SELECT *, unnest(range(if(length(cnpj) = 13, 10, 1))) AS filler FROM clean_registry)
    WHERE length(cnpj) < 14
)
SELECT padded.* EXCLUDE (digits), holder.reg_op AS also_held_by
FROM padded
LEFT JOIN clean_registry holder ON holder.cnpj = restored_cnpj
WHERE list_unique(digits) > 1
  AND digits[13] = list_sum([digits[i] * (2 + (12 - i) % 8) FOR i IN range(1, 13)]) * 10 % 11 % 10
  AND digits[14] = list_sum([digits[i] * (2 + (13 - i) % 8) FOR i IN range(1, 14)]) * 10 % 11 % 10
