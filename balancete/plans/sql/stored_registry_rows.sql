-- The rows of the registry table, without their ids.
SELECT * REPLACE (coalesce(razao_social, 'SEM NOME') AS razao_social)
FROM clean_registry
WHERE reg_op IS NOT NULL AND cnpj <> '' AND cnpj NOT IN (SELECT entry FROM overlong_registry_values)
QUALIFY count(*) OVER (PARTITION BY reg_op) = 1
