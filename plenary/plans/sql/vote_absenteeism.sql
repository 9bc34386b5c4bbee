WITH total AS (SELECT count(DISTINCT id_votacao) AS t FROM silver_ballots),
voted AS (SELECT id_deputado, count(DISTINCT id_votacao) AS n FROM silver_votes
          WHERE id_votacao IS NOT NULL AND id_deputado IS NOT NULL GROUP BY ALL)
SELECT m.id_deputado, m.nome, m.sigla_partido, m.sigla_uf, coalesce(v.n, 0) AS n_votou,
       total.t - coalesce(v.n, 0) AS n_ausencias,
       CAST(total.t - coalesce(v.n, 0) AS DOUBLE) / total.t AS taxa_ausencia
FROM silver_members m CROSS JOIN total LEFT JOIN voted v ON v.id_deputado = m.id_deputado
WHERE total.t > 0
