SELECT id_deputado, nome, sigla_partido, sigla_uf, n_ausencias,
       CAST(round(CAST(taxa_ausencia AS DECIMAL(38,12)), 3) AS DOUBLE) AS taxa_ausencia
FROM vote_absenteeism WHERE taxa_ausencia > 0 ORDER BY 6 DESC, id_deputado LIMIT 10
