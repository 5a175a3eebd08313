-- Runs of consecutive downloads in which a company's number, name, kind and state stay the same.
WITH days AS (
    SELECT downloaded_on, lead(downloaded_on) OVER in_time AS next_download, row_number() OVER in_time AS download_no
    FROM (SELECT DISTINCT downloaded_on FROM registry_snapshots)
    WINDOW in_time AS (ORDER BY downloaded_on)
), runs AS (
    SELECT *, download_no - row_number() OVER (PARTITION BY cnpj, reg_op, razao_social, modalidade, uf
                                               ORDER BY downloaded_on) AS run
    FROM cleaned_downloads
    JOIN days USING (downloaded_on)
    WHERE cnpj <> ''
)
SELECT cnpj, (row_number() OVER (PARTITION BY cnpj ORDER BY min(downloaded_on)))::INT AS version_no,
       reg_op, razao_social, modalidade, uf,
       min(downloaded_on) AS valid_from, last(next_download ORDER BY downloaded_on) AS valid_to
FROM runs
GROUP BY cnpj, reg_op, razao_social, modalidade, uf, run
