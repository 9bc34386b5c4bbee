WITH obs AS (
  SELECT DISTINCT id AS id_deputado, siglaPartido AS sigla_partido, CAST(_audit.ingest_ts AS TIMESTAMPTZ) AS t
  FROM deputados
), flagged AS (
  SELECT *, lag(sigla_partido) OVER w AS prev, row_number() OVER w AS rn FROM obs
  WINDOW w AS (PARTITION BY id_deputado ORDER BY t, sigla_partido)
), starts AS (
  SELECT id_deputado, sigla_partido, t FROM flagged WHERE rn = 1 OR prev IS DISTINCT FROM sigla_partido
)
SELECT id_deputado, sigla_partido, CAST(timezone('UTC', t) AS TIMESTAMP) AS valido_de,
       CAST(timezone('UTC', lead(t) OVER (PARTITION BY id_deputado ORDER BY t)) AS TIMESTAMP) AS valido_ate,
       lead(t) OVER (PARTITION BY id_deputado ORDER BY t) IS NULL AS atual
FROM starts
