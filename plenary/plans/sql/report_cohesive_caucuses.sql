SELECT id_frente, nome_frente, CAST(round(CAST(alinhamento_medio AS DECIMAL(38,12)), 3) AS DOUBLE) AS alinhamento,
       qtd_votacoes
FROM caucus_cohesion WHERE qtd_votacoes >= 5 ORDER BY 3 DESC, id_frente LIMIT 10
