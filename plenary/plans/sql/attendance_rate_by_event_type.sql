WITH typed AS (SELECT id_evento, descricao_tipo FROM silver_events WHERE descricao_tipo IS NOT NULL),
tot AS (SELECT descricao_tipo, count(*) AS total_tipo FROM typed GROUP BY ALL)
SELECT a.id_deputado, t.descricao_tipo, count(*) AS n_presencas, max(tot.total_tipo) AS total_tipo,
       CAST(count(*) AS DOUBLE) / max(tot.total_tipo) AS taxa_presenca
FROM silver_attendance a JOIN typed t USING (id_evento) JOIN tot USING (descricao_tipo)
WHERE a.id_deputado IS NOT NULL
GROUP BY a.id_deputado, t.descricao_tipo
