-- Latest landed row (ties on ingest time broken by the other columns, greatest first) per (ballot, member), member fields lifted from the nested struct.
SELECT _parent_id AS id_votacao, deputado_.id AS id_deputado, tipoVoto AS tipo_voto,
       CAST(try_strptime(dataRegistroVoto, ['%Y-%m-%d', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS TIMESTAMP) AS data_registro_voto,
       deputado_.nome AS nome_deputado, deputado_.siglaPartido AS sigla_partido, deputado_.siglaUf AS sigla_uf
FROM votacao_votos
QUALIFY row_number() OVER (PARTITION BY _parent_id, deputado_.id ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    tipoVoto DESC NULLS LAST, dataRegistroVoto DESC NULLS LAST, deputado_.nome DESC NULLS LAST, deputado_.siglaPartido DESC NULLS LAST, deputado_.siglaUf DESC NULLS LAST) = 1
