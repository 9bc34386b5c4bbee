SELECT _parent_id, tipoVoto, dataRegistroVoto, deputado_.id AS id_deputado, deputado_.nome AS nome_deputado,
       deputado_.siglaPartido AS sigla_partido, deputado_.siglaUf AS sigla_uf, _audit
FROM votacao_votos
