WITH per AS (
  SELECT v.id_votacao, f.id_frente,
         count(*) FILTER (WHERE v.tipo_voto = 'Sim') AS Sim,
         count(*) FILTER (WHERE v.tipo_voto IN ('Não', 'Nao')) AS Nao
  FROM silver_votes v JOIN silver_caucus_members f ON f.id_deputado = v.id_deputado
  WHERE v.id_votacao IS NOT NULL AND f.id_frente IS NOT NULL
  GROUP BY ALL
)
SELECT p.id_frente, avg(CAST(greatest(Sim, Nao) AS DOUBLE) / (Sim + Nao)) AS alinhamento_medio,
       count(*) AS qtd_votacoes, max(c.nome_frente) AS nome_frente
FROM per p LEFT JOIN silver_caucuses c ON c.id_frente = p.id_frente
WHERE Sim + Nao >= 2
GROUP BY p.id_frente
