-- Latest landed row (ties on ingest time broken by the other columns, greatest first) per ballot, registration time read as UTC.
SELECT id AS id_votacao,
       CAST(try_strptime(dataHoraRegistro, ['%Y-%m-%d', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS TIMESTAMP) AS data_hora_registro,
       siglaOrgao, descricao
FROM votacoes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    dataHoraRegistro DESC NULLS LAST, siglaOrgao DESC NULLS LAST, descricao DESC NULLS LAST) = 1
