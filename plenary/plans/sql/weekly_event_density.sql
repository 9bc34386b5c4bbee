SELECT CAST(isoyear(data_hora_inicio) AS INTEGER) AS ano, CAST(week(data_hora_inicio) AS INTEGER) AS semana,
       count(*) AS qtd_eventos
FROM silver_events WHERE data_hora_inicio IS NOT NULL
GROUP BY ALL
