-- First N parents of each child endpoint in landing order; roll-call ballots only for votes.
WITH ranked AS (
  SELECT 'frente_membros' AS endpoint, CAST(id AS VARCHAR) AS parent_id, CAST(_audit.ingest_ts AS TIMESTAMPTZ) AS t, 30 AS cap
  FROM frentes WHERE id IS NOT NULL
  UNION ALL
  SELECT 'deputado_despesas', CAST(id AS VARCHAR), CAST(_audit.ingest_ts AS TIMESTAMPTZ), 20 FROM deputados WHERE id IS NOT NULL
  UNION ALL
  SELECT 'evento_deputados', CAST(id AS VARCHAR), CAST(_audit.ingest_ts AS TIMESTAMPTZ), 10 FROM eventos WHERE id IS NOT NULL
  UNION ALL
  SELECT 'votacao_votos', id, CAST(_audit.ingest_ts AS TIMESTAMPTZ), 40 FROM votacoes
  WHERE id IS NOT NULL AND contains(descricao, 'Total:')
), numbered AS (
  SELECT endpoint, CAST(row_number() OVER (PARTITION BY endpoint ORDER BY t, parent_id) AS INTEGER) AS parent_pos,
         parent_id, cap
  FROM ranked
)
SELECT endpoint, parent_pos, parent_id FROM numbered WHERE parent_pos <= cap
