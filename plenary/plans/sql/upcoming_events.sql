SELECT * FROM silver_events WHERE data_hora_inicio > TIMESTAMP '2026-10-01 00:00:00'
