SELECT id_frente, nome_frente, n_membros, n_partidos, CAST(round(CAST(hhi AS DECIMAL(38,12)), 4) AS DOUBLE) AS hhi
FROM caucus_diversity ORDER BY hhi, id_frente LIMIT 10
