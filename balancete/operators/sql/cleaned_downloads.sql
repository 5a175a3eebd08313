-- Each registry download cleaned by itself. The current one has no date.
WITH downloads AS (
    SELECT * FROM registry_snapshots
    UNION ALL BY NAME
    SELECT * FROM insurer_registry
), emptied AS (
    SELECT downloaded_on, nullif(COLUMNS(* EXCLUDE (downloaded_on)), '') AS "\0" FROM downloads
), named AS (
    SELECT downloaded_on, registro_operadora AS reg_op, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS cnpj,
           razao_social, nome_fantasia, modalidade, logradouro, numero, complemento, bairro, cidade, uf, cep, ddd,
           telefone, fax, endereco_eletronico, representante, cargo_representante,
           regiao_de_comercializacao AS regiao_comercializacao, d.day AS data_registro_ans
    FROM emptied
    LEFT JOIN date_readings d ON d.text = data_registro_ans
)
SELECT *
FROM named
QUALIFY row_number() OVER (
    PARTITION BY downloaded_on, cnpj
    ORDER BY data_registro_ans DESC NULLS LAST, reg_op, razao_social, nome_fantasia, modalidade, logradouro, numero,
             complemento, bairro, cidade, uf, cep, ddd, telefone, fax, endereco_eletronico, representante,
             cargo_representante, regiao_comercializacao
) = 1
