WITH cast_votes AS (SELECT id_votacao, id_deputado, tipo_voto = 'Sim' AS yes FROM silver_votes WHERE id_deputado IS NOT NULL AND tipo_voto IN ('Sim', 'Não', 'Nao'))
SELECT a.id_deputado AS id_deputado_a, b.id_deputado AS id_deputado_b, count(*) AS n_comuns,
       count(*) FILTER (a.yes = b.yes) AS n_iguais, count(*) FILTER (a.yes = b.yes) / count(*) AS concordancia
FROM cast_votes a JOIN cast_votes b ON a.id_votacao = b.id_votacao AND a.id_deputado < b.id_deputado
GROUP BY ALL
