WITH cast_votes AS (
  SELECT id_votacao, id_deputado, sigla_partido, tipo_voto = 'Sim' AS yes FROM silver_votes
  WHERE id_deputado IS NOT NULL AND sigla_partido IS NOT NULL AND tipo_voto IN ('Sim', 'Não', 'Nao')
), sides AS (
  SELECT id_votacao, sigla_partido, count(*) FILTER (yes) AS n_yes, count(*) FILTER (NOT yes) AS n_no FROM cast_votes GROUP BY ALL
)
SELECT id_deputado, count(*) AS n_votos, count(*) FILTER (yes <> (n_yes > n_no)) AS n_contrarios,
       count(*) FILTER (yes <> (n_yes > n_no)) / count(*) AS taxa_dissidencia
FROM cast_votes JOIN sides USING (id_votacao, sigla_partido)
WHERE n_yes <> n_no AND n_yes + n_no >= 2
GROUP BY id_deputado
