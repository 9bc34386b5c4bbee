-- Latest landed row (ties on ingest time broken by the other columns, greatest first) per body, dates from text that starts with a valid yyyy-MM-dd.
SELECT id AS id_orgao, sigla AS sigla_orgao, nome AS nome_orgao, codTipoOrgao AS cod_tipo_orgao,
       tipoOrgao AS tipo_orgao,
       CASE WHEN regexp_matches(dataInicio, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
            THEN CAST(try_strptime(substr(dataInicio, 1, 10), '%Y-%m-%d') AS DATE) END AS data_inicio,
       CASE WHEN regexp_matches(dataFim, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
            THEN CAST(try_strptime(substr(dataFim, 1, 10), '%Y-%m-%d') AS DATE) END AS data_fim
FROM orgaos
QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    sigla DESC NULLS LAST, nome DESC NULLS LAST, codTipoOrgao DESC NULLS LAST, tipoOrgao DESC NULLS LAST, dataInicio DESC NULLS LAST, dataFim DESC NULLS LAST) = 1
