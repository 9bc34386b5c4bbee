SELECT id_deputado, nome, sigla_partido, sigla_uf, n_presencas, n_votos,
       CAST(round(CAST(engajamento AS DECIMAL(38,12)), 3) AS DOUBLE) AS engajamento,
       CAST(round(CAST(percentil AS DECIMAL(38,12)), 3) AS DOUBLE) AS percentil
FROM engagement_score ORDER BY 7 DESC, id_deputado LIMIT 10
