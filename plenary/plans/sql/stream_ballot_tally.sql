SELECT id_votacao, count(*) FILTER (tipo_voto = 'Sim') AS sim, count(*) FILTER (tipo_voto IN ('Não', 'Nao')) AS nao,
       count(*) FILTER (tipo_voto IS NULL OR tipo_voto NOT IN ('Sim', 'Não', 'Nao')) AS outros, max(data_registro_voto) AS ultimo_voto
FROM silver_votes GROUP BY id_votacao
