SELECT id,
       CAST(try_strptime(dataHoraInicio, ['%Y-%m-%d', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS TIMESTAMP) AS dataHoraInicio,
       CAST(try_strptime(dataHoraFim, ['%Y-%m-%d', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS TIMESTAMP) AS dataHoraFim,
       descricaoTipo, situacao, orgaos, _audit
FROM eventos
