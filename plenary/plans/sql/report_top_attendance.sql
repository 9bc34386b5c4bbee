SELECT id_deputado, nome, sigla_partido, sigla_uf, n_presencas,
       CAST(round(CAST(taxa_presenca AS DECIMAL(38,12)), 3) AS DOUBLE) AS taxa_presenca
FROM attendance_rate ORDER BY 6 DESC, id_deputado LIMIT 10
