-- Herfindahl index of party shares per caucus (null party = one bucket).
WITH per_party AS (
  SELECT id_frente, sigla_partido, count(*) AS n FROM caucus_atlas GROUP BY ALL
), hhi AS (
  SELECT id_frente, CAST(sum(n * n) AS DOUBLE) / (CAST(sum(n) AS DOUBLE) * CAST(sum(n) AS DOUBLE)) AS hhi,
         count(sigla_partido) AS n_partidos
  FROM per_party GROUP BY id_frente
)
SELECT a.id_frente, max(a.nome_frente) AS nome_frente, count(*) AS n_membros, max(h.n_partidos) AS n_partidos,
       count(DISTINCT a.sigla_uf) + max(CASE WHEN a.sigla_uf IS NULL THEN 1 ELSE 0 END) AS n_ufs,
       max(h.hhi) AS hhi
FROM caucus_atlas a JOIN hhi h USING (id_frente)
GROUP BY a.id_frente
