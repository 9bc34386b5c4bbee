SELECT _parent_id, tipoVoto, dataRegistroVoto, deputado_.id AS deputado__id, deputado_.nome AS deputado__nome,
       deputado_.siglaPartido AS deputado__siglaPartido, deputado_.siglaUf AS deputado__siglaUf,
       deputado_.uri AS deputado__uri
FROM votacao_votos
