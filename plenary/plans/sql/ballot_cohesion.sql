-- Per ballot and party on the vote: yes, no and the majority share (two or more yes/no votes).
SELECT id_votacao, sigla_partido, Sim, Nao, Sim + Nao AS total,
       CAST(greatest(Sim, Nao) AS DOUBLE) / (Sim + Nao) AS alinhamento
FROM (SELECT id_votacao, sigla_partido,
             count(*) FILTER (WHERE tipo_voto = 'Sim') AS Sim,
             count(*) FILTER (WHERE tipo_voto IN ('Não', 'Nao')) AS Nao
      FROM silver_votes WHERE id_votacao IS NOT NULL AND sigla_partido IS NOT NULL GROUP BY ALL)
WHERE Sim + Nao >= 2
