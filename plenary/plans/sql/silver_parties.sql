-- Latest landed row (ties on ingest time broken by the other columns, greatest first) per party id.
SELECT id AS id_partido, sigla AS sigla_partido, nome AS nome_partido, uri
FROM partidos
QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    sigla DESC NULLS LAST, nome DESC NULLS LAST, uri DESC NULLS LAST) = 1
