-- Latest row per (_parent_id, id); ties on ingest time broken by the other columns, greatest first.
SELECT _parent_id, id, nome, siglaPartido, siglaUf, _audit
FROM frente_membros
QUALIFY row_number() OVER (PARTITION BY _parent_id, id ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    nome DESC NULLS LAST, siglaPartido DESC NULLS LAST, siglaUf DESC NULLS LAST, _audit.ingest_ts DESC NULLS LAST,
    _audit.endpoint DESC NULLS LAST, _audit.source_url DESC NULLS LAST) = 1
