-- Rows, null key parts, repeated keys and orphan member references per silver table.
WITH t AS (
  SELECT 'silver_parties' AS tabela, count(*) AS linhas, count(*) FILTER (WHERE id_partido IS NULL) AS chave_nula,
         count(*) - count(DISTINCT id_partido) AS rep, CAST(NULL AS BIGINT) AS orfaos FROM silver_parties
  UNION ALL SELECT 'silver_members', count(*), count(*) FILTER (WHERE id_deputado IS NULL), 0, NULL FROM silver_members
  UNION ALL SELECT 'silver_caucuses', count(*), count(*) FILTER (WHERE id_frente IS NULL), 0, NULL FROM silver_caucuses
  UNION ALL SELECT 'silver_bodies', count(*), count(*) FILTER (WHERE id_orgao IS NULL), 0, NULL FROM silver_bodies
  UNION ALL SELECT 'silver_events', count(*), count(*) FILTER (WHERE id_evento IS NULL), 0, NULL FROM silver_events
  UNION ALL SELECT 'silver_ballots', count(*), count(*) FILTER (WHERE id_votacao IS NULL), 0, NULL FROM silver_ballots
  UNION ALL SELECT 'silver_caucus_members', count(*), count(*) FILTER (WHERE id_frente IS NULL OR id_deputado IS NULL), 0,
         count(*) FILTER (WHERE id_deputado IS NOT NULL AND id_deputado NOT IN (SELECT id_deputado FROM silver_members))
         FROM silver_caucus_members
  UNION ALL SELECT 'silver_attendance', count(*), count(*) FILTER (WHERE id_evento IS NULL OR id_deputado IS NULL), 0,
         count(*) FILTER (WHERE id_deputado IS NOT NULL AND id_deputado NOT IN (SELECT id_deputado FROM silver_members))
         FROM silver_attendance
  UNION ALL SELECT 'silver_votes', count(*), count(*) FILTER (WHERE id_votacao IS NULL OR id_deputado IS NULL), 0,
         count(*) FILTER (WHERE id_deputado IS NOT NULL AND id_deputado NOT IN (SELECT id_deputado FROM silver_members))
         FROM silver_votes
  UNION ALL SELECT 'silver_expenses', count(*), count(*) FILTER (WHERE id_deputado IS NULL OR cod_documento IS NULL), 0,
         count(*) FILTER (WHERE id_deputado IS NOT NULL AND id_deputado NOT IN (SELECT id_deputado FROM silver_members))
         FROM silver_expenses
)
SELECT tabela, linhas, chave_nula, CAST(rep AS BIGINT) AS chave_repetida, CAST(orfaos AS BIGINT) AS orfaos FROM t
