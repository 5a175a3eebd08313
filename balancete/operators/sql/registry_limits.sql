-- The most code points of each text column of the registry table.
SELECT *
FROM (VALUES ('reg_op', 50), ('cnpj', 30), ('razao_social', 150), ('nome_fantasia', 150), ('modalidade', 100),
             ('logradouro', 250), ('numero', 20), ('complemento', 100), ('bairro', 100), ('cidade', 100), ('uf', 2),
             ('cep', 20), ('ddd', 5), ('telefone', 50), ('fax', 50), ('endereco_eletronico', 150),
             ('representante', 200), ('cargo_representante', 200), ('regiao_comercializacao', 15)
     ) AS limits(column_name, longest)
