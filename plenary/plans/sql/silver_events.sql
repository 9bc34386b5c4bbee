-- Latest landed row (ties on ingest time broken by the other columns, greatest first) per event, zone-less start and end read as UTC.
SELECT id AS id_evento,
       CAST(try_strptime(dataHoraInicio, ['%Y-%m-%d', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS TIMESTAMP) AS data_hora_inicio,
       CAST(try_strptime(dataHoraFim, ['%Y-%m-%d', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS TIMESTAMP) AS data_hora_fim,
       descricaoTipo AS descricao_tipo, situacao, orgaos
FROM eventos
QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    dataHoraInicio DESC NULLS LAST, dataHoraFim DESC NULLS LAST, descricaoTipo DESC NULLS LAST, situacao DESC NULLS LAST, orgaos DESC NULLS LAST) = 1
