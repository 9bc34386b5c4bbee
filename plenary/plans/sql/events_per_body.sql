WITH listed AS (
  SELECT u.o.id AS id_orgao, e.id_evento, e.data_hora_inicio
  FROM silver_events e, (SELECT unnest(e.orgaos) AS o) u
)
SELECT l.id_orgao, max(b.sigla_orgao) AS sigla_orgao, max(b.nome_orgao) AS nome_orgao,
       count(DISTINCT l.id_evento) AS qtd_eventos, min(l.data_hora_inicio) AS primeiro_evento,
       max(l.data_hora_inicio) AS ultimo_evento
FROM listed l LEFT JOIN silver_bodies b ON b.id_orgao = l.id_orgao
WHERE l.id_orgao IS NOT NULL
GROUP BY l.id_orgao
