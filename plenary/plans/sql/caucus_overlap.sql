-- Shared members and Jaccard similarity of every caucus pair sharing a member.
WITH m AS (
  SELECT DISTINCT id_frente, id_deputado FROM silver_caucus_members
  WHERE id_frente IS NOT NULL AND id_deputado IS NOT NULL
), sizes AS (SELECT id_frente, count(*) AS k FROM m GROUP BY id_frente),
pairs AS (
  SELECT a.id_frente AS id_frente_a, b.id_frente AS id_frente_b, count(*) AS n_comuns
  FROM m a JOIN m b ON a.id_deputado = b.id_deputado AND a.id_frente < b.id_frente
  GROUP BY ALL
)
SELECT p.id_frente_a, p.id_frente_b, p.n_comuns,
       CAST(p.n_comuns AS DOUBLE) / CAST(sa.k + sb.k - p.n_comuns AS DOUBLE) AS jaccard
FROM pairs p JOIN sizes sa ON sa.id_frente = p.id_frente_a JOIN sizes sb ON sb.id_frente = p.id_frente_b
