WITH total AS (SELECT count(DISTINCT id_evento) AS t FROM silver_events),
per AS (SELECT id_deputado, count(*) AS n FROM silver_attendance WHERE id_deputado IS NOT NULL GROUP BY ALL)
SELECT p.id_deputado, m.nome, m.sigla_partido, m.sigla_uf, p.n AS n_presencas, total.t AS total_eventos,
       CAST(p.n AS DOUBLE) / total.t AS taxa_presenca
FROM per p CROSS JOIN total LEFT JOIN silver_members m ON m.id_deputado = p.id_deputado
WHERE total.t > 0
