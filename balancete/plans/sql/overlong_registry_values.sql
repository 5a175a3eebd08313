-- The columns in which a cleaned registry entry is too long.
SELECT entry, column_name
FROM (UNPIVOT (SELECT cnpj AS entry, * EXCLUDE (data_registro_ans) FROM clean_registry)
      ON COLUMNS(* EXCLUDE (entry)) INTO NAME column_name VALUE text)
JOIN registry_limits USING (column_name)
WHERE length(text) > longest
