-- Latest landed row (ties on ingest time broken by the other columns, greatest first) per member id, renamed to snake_case.
SELECT id AS id_deputado, nome, siglaPartido AS sigla_partido, siglaUf AS sigla_uf,
       idLegislatura AS id_legislatura, urlFoto AS url_foto, email, uriPartido
FROM deputados
QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    nome DESC NULLS LAST, siglaPartido DESC NULLS LAST, siglaUf DESC NULLS LAST, idLegislatura DESC NULLS LAST, urlFoto DESC NULLS LAST, email DESC NULLS LAST, uriPartido DESC NULLS LAST) = 1
