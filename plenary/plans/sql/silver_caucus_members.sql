-- Latest landed row (ties on ingest time broken by the other columns, greatest first) per (caucus, member).
SELECT _parent_id AS id_frente, id AS id_deputado, nome AS nome_deputado,
       siglaPartido AS sigla_partido, siglaUf AS sigla_uf
FROM frente_membros
QUALIFY row_number() OVER (PARTITION BY _parent_id, id ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    nome DESC NULLS LAST, siglaPartido DESC NULLS LAST, siglaUf DESC NULLS LAST) = 1
