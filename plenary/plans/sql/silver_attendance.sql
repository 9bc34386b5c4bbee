-- Latest landed row (ties on ingest time broken by the other columns, greatest first) per (event, member).
SELECT _parent_id AS id_evento, id AS id_deputado, siglaPartido AS sigla_partido, siglaUf AS sigla_uf
FROM evento_deputados
QUALIFY row_number() OVER (PARTITION BY _parent_id, id ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    siglaPartido DESC NULLS LAST, siglaUf DESC NULLS LAST) = 1
