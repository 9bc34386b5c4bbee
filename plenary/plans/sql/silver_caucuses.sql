-- Latest landed row (ties on ingest time broken by the other columns, greatest first) per caucus id.
SELECT id AS id_frente, titulo AS nome_frente, idLegislatura AS id_legislatura
FROM frentes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    titulo DESC NULLS LAST, idLegislatura DESC NULLS LAST) = 1
