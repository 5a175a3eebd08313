-- Raw rows and distinct values that break each rule of the registry table.
WITH cells AS (
    SELECT column_name, nullif(raw, '') AS text, count(*) OVER (PARTITION BY column_name, raw) AS n_copies
    FROM (SELECT * RENAME (registro_operadora AS reg_op, regiao_de_comercializacao AS regiao_comercializacao)
          FROM insurer_registry)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (*))
), rules(rule, column_name, longest) AS (
    SELECT 'length', * FROM registry_limits
    UNION ALL SELECT 'required', unnest(['reg_op', 'cnpj', 'razao_social']), NULL
    UNION ALL SELECT 'unique', unnest(['reg_op', 'cnpj']), NULL
    UNION ALL SELECT 'date', 'data_registro_ans', NULL
), checked AS (
    SELECT rule, column_name, text,
           CASE rule WHEN 'length' THEN length(text) > longest
                     WHEN 'required' THEN text IS NULL AND n_copies > 0
                     WHEN 'unique' THEN text IS NOT NULL AND n_copies > 1
                     ELSE text IS NOT NULL AND day IS NULL END AS broken
    FROM rules
    LEFT JOIN cells USING (column_name)
    LEFT JOIN date_readings USING (text)
)
SELECT rule, column_name, count(*) FILTER (broken) AS n_rows, count(DISTINCT text) FILTER (broken) AS n_values
FROM checked
GROUP BY rule, column_name
