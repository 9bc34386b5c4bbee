SELECT id AS id_deputado, nome, siglaPartido AS sigla_partido, siglaUf AS sigla_uf, idLegislatura AS id_legislatura,
       urlFoto AS url_foto, email, uriPartido, _audit
FROM deputados
