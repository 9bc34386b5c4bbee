WITH base AS (
  SELECT m.id_deputado, m.nome, m.sigla_partido, m.sigla_uf,
         coalesce(p.n, 0) AS n_presencas, coalesce(v.n, 0) AS n_votos
  FROM silver_members m
  LEFT JOIN (SELECT id_deputado, count(*) AS n FROM silver_attendance GROUP BY ALL) p USING (id_deputado)
  LEFT JOIN (SELECT id_deputado, count(*) AS n FROM silver_votes GROUP BY ALL) v USING (id_deputado)
), b AS (SELECT min(n_presencas) AS plo, max(n_presencas) AS phi, min(n_votos) AS vlo, max(n_votos) AS vhi FROM base),
s AS (
  SELECT base.*,
         CASE WHEN phi = plo THEN 0.0 ELSE CAST(n_presencas - plo AS DOUBLE) / CAST(phi - plo AS DOUBLE) END AS presencas_norm,
         CASE WHEN vhi = vlo THEN 0.0 ELSE CAST(n_votos - vlo AS DOUBLE) / CAST(vhi - vlo AS DOUBLE) END AS votos_norm
  FROM base, b
), e AS (SELECT *, (presencas_norm + votos_norm) / 2.0 AS engajamento FROM s)
SELECT id_deputado, nome, sigla_partido, sigla_uf, n_presencas, n_votos, presencas_norm, votos_norm, engajamento,
       (rank() OVER (ORDER BY engajamento) + (count(*) OVER (PARTITION BY engajamento) - 1) / 2.0)
         / count(*) OVER () AS percentil
FROM e
